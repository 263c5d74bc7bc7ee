"""Ingest CSV files from a landing folder as they arrive, and reconcile their record counts."""

from collections.abc import Container, Mapping
from dataclasses import asdict
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardledger.functions.money import total
from cardledger.operators.admission import DUPLICATE_REASON
from cardledger.operators.enrich import with_processing_timestamp
from cardledger.operators.feeds import FILE_FEED, Feed
from cardledger.operators.ordered import assign_time_slices
from cardledger.operators.records import PARSE_ERROR_REASONS
from cardledger.schema import REJECT_REASON_COL, PROCESSING_TS_COL
from cardledger.session import cached, parallelism, run_concurrently
from cardledger.sources.csv_files import scan_files, watch_folder
from cardledger.sources.datasets import create_empty_table, load_dataset
from cardledger.sources.folder import Folder
from cardledger.sources.store import Change, DatasetLayout
from cardledger.sources.table import TransactionTable, insert_new, origins
from cardledger.streaming.replay import Replay
from cardledger.streaming.sink import (
    SERVICE_SETTINGS,
    ZERO_INTERVAL_SETTINGS,
    StreamSettings,
    start_stream,
)

LOADED_FILES_DATASET = "loaded_files"


def start_folder_ingest(
    landed: DataFrame,
    table: TransactionTable,
    settings: StreamSettings = SERVICE_SETTINGS,
    identity: Mapping[str, Column] | None = None,
    feed: Feed = FILE_FEED,
) -> StreamingQuery:
    """Load each file reported by ``watch_folder`` exactly once, parsing it with its own header.

    ``identity`` derives ``landed_at`` and ``file_id`` from a file's ``modified_at`` and ``path``,
    which are also the defaults. Deduplication keeps the first record per id, ordered by
    ``landed_at`` and then ``file_id``.
    """
    identity = identity or _path_identity_columns()

    def write_batch(write_txn: Change, files: DataFrame) -> dict | None:
        with cached(files.coalesce(parallelism(table.spark))) as cached_files:
            return load_files(write_txn, cached_files)

    def load_files(write_txn: Change, files: DataFrame) -> dict | None:
        # Collect only file metadata; the driver already holds this listing to plan the batch.
        file_metadata = files.select("location", "length", PROCESSING_TS_COL).collect()
        if not file_metadata:
            return None
        paths, sizes, timestamps = zip(*file_metadata, strict=True)
        records = feed.screen(
            scan_files(table.spark, paths, sizes=sizes).withColumns(identity)
        )
        loaded_files = files.withColumns(identity)
        report, _ = run_concurrently(
            table.spark,
            partial(insert_new, write_txn, records, feed, max(timestamps)),
            partial(
                write_txn.append,
                LOADED_FILES_DATASET,
                loaded_files,
                DatasetLayout(["file_id"]),
                len(paths),
            ),
        )
        return {"files": len(paths), **asdict(report)}

    return start_stream(
        with_processing_timestamp(landed), table, write_batch, "folder-ingest", settings
    )


def _path_identity_columns() -> dict[str, Column]:
    return {"landed_at": F.col("modified_at"), "file_id": F.col("path")}


def unread_files(
    spark: SparkSession, folder: str, loaded_paths: Container[str] = ()
) -> DataFrame:
    """List the landing folder's files that Spark skips: empty files and ``is_hidden`` files.

    A name starting with ``.`` or ``_`` marks a file that is still being written. It is loaded
    once it has been renamed. Locations in ``loaded_paths`` are not checked.
    """
    file_metadata = list(Folder(spark, folder).unread_files(loaded_paths))
    files = spark.createDataFrame(
        file_metadata, "path string, millis bigint, is_hidden boolean"
    )
    return (
        files.withColumn("modified_at", F.timestamp_millis("millis"))
        .drop("millis")
        .coalesce(1)
    )


def reconcile_files(
    table: TransactionTable, folder: str, identity: Mapping[str, Column] | None = None
) -> DataFrame:
    """Count each file's records by outcome, based on the current table and quarantine.

    Any ``unread_files`` in ``folder`` get zero counts, and hidden ones are flagged as ``skipped``.
    """
    snapshot = table.snapshot()
    loaded_paths = {
        location
        for (location,) in snapshot.read(
            LOADED_FILES_DATASET, "location string"
        ).collect()
    }
    unread = unread_files(table.spark, folder, loaded_paths).withColumns(
        identity or _path_identity_columns()
    )
    file_schema = f"file_id {dict(unread.dtypes)['file_id']}"
    stored = table.read().join(origins(snapshot, file_schema).dropna(), "id")
    quarantined = table.quarantine(
        FILE_FEED, f"{file_schema}, {REJECT_REASON_COL} string"
    )
    outcomes = (
        stored.select("file_id", F.lit("stored").alias(REJECT_REASON_COL), "amount")
        .unionByName(quarantined, allowMissingColumns=True)
        .unionByName(
            snapshot.read(LOADED_FILES_DATASET, file_schema), allowMissingColumns=True
        )
        .unionByName(unread.select("file_id", "is_hidden"), allowMissingColumns=True)
    )
    outcome = F.col(REJECT_REASON_COL)
    return outcomes.groupBy("file_id").agg(
        F.count(outcome).alias("record_count"),
        F.count_if(outcome.isin(*PARSE_ERROR_REASONS)).alias("unreadable_count"),
        F.count_if(
            ~outcome.isin(*PARSE_ERROR_REASONS, DUPLICATE_REASON, "stored")
        ).alias("unstorable_count"),
        F.count_if(outcome == DUPLICATE_REASON).alias("duplicate_count"),
        F.count_if(outcome == "stored").alias("stored_count"),
        total().alias("stored_amount"),
        (F.count_if("is_hidden") > 0).alias("skipped"),
    )


def csv_folder_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay ``export_files`` into a watched folder, ingest them, and reconcile each file.

    Each file's path encodes its original landing time and its id.
    """
    files = load_dataset(spark, data_dir, "export_files")
    landed_at_digits = F.regexp_replace(F.col("landed_at").cast("string"), r"\D", "")
    replay = Replay.of_files(
        files,
        slice_no=assign_time_slices(files, "landed_at", 2),
        name=F.concat_ws("_", landed_at_digits, "file_id"),
        content=F.col("content"),
    )
    extract_from_path = partial(
        F.regexp_extract, "path", r"=(\d+)_(-?\d+)(?:/[^/]+)?\z"
    )
    identity = {
        "landed_at": extract_from_path(1),
        "file_id": extract_from_path(2).cast("bigint"),
    }
    table = create_empty_table(spark)
    landed = watch_folder(spark, replay.path)
    replay.feed(start_folder_ingest(landed, table, ZERO_INTERVAL_SETTINGS, identity))
    return reconcile_files(table, replay.path, identity).drop("skipped")
