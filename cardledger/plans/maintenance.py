"""Table maintenance: corrections, repairs, compaction and retention.

Each job is idempotent, runs as a single commit and rewrites only the affected part directories.
"""

from dataclasses import asdict, replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.functions.clock import format_chunk_start
from cardledger.functions.money import total
from cardledger.functions.text import repair_zip
from cardledger.operators.admission import admit, compute_id_footprint, prune_known_ids
from cardledger.operators.constraints import screen
from cardledger.operators.enrich import with_processing_timestamp
from cardledger.operators.feeds import BATCH_FEED, Feed
from cardledger.operators.keyed import (
    broadcast_if_small,
    first_per_key,
    null_safe_join,
    prefilter_by_keys,
)
from cardledger.operators.ordered import assign_time_slices
from cardledger.operators.records import flatten_struct, split_by_reason
from cardledger.schema import (
    FIELDS,
    REJECT_REASON_COL,
    RECORD_COL,
    FIELDS_WITH_TIMESTAMP,
)
from cardledger.session import cached, run_concurrently
from cardledger.sources.compaction import TARGET_FILE_BYTES
from cardledger.sources.datasets import (
    create_empty_table,
    filled_table,
    load_dataset,
    load_history,
)
from cardledger.sources.store import Snapshot
from cardledger.sources.table import (
    CHUNK_COL,
    CHUNKED_SCHEMA,
    TransactionTable,
    import_history,
    add_ids,
    add_rejects,
    add_rows,
    read_id_index,
    parts_by_chunk,
    quarantine_dataset_name,
    read_rows,
    read_rows_with_part,
)

ARCHIVE_DATASET = "archive"
CORRECTIONS_DATASET = "corrections"
RECOVERED_DATASET = "recovered"
ZIP_REPAIRS_DATASET = "zip_repairs"


def upsert_corrections(
    table: TransactionTable,
    corrections: DataFrame,
    feed: Feed,
    processing_time: datetime | None = None,
) -> None:
    """Upsert the latest valid version of each id, replacing the entire stored row.

    A changed date moves the row to its new chunk. The ``corrections`` dataset logs each changed id
    with its ``outcome``. Invalid rows and rows with archived ids go to the quarantine of
    ``make_corrections_feed(feed)``.
    """
    write_txn = table.begin()
    valid, rejected = split_by_reason(
        _reject_archived_ids(write_txn, feed.screen(corrections))
    )
    versions = flatten_struct(valid, keep=feed.position)
    latest = first_per_key(
        versions, ["id"], [F.desc(column) for column in feed.position]
    )
    with cached(latest), cached(
        _find_new_or_changed_records(write_txn, latest)
    ) as upserts:
        updates_by_part = dict(upserts.groupBy("part").count().collect())
        insert_count = updates_by_part.pop(None, 0)
        is_new = F.isnull("part")
        outcome = F.when(is_new, "inserted").otherwise("updated").alias("outcome")
        updated_ids = upserts.filter(~is_new).select("id")
        updated_ids = broadcast_if_small(updated_ids, sum(updates_by_part.values()))
        existing_rows = read_rows(write_txn, updates_by_part).select(
            *FIELDS_WITH_TIMESTAMP
        )
        corrected = with_processing_timestamp(upserts, processing_time).select(
            *FIELDS_WITH_TIMESTAMP
        )
        merged = existing_rows.join(updated_ids, "id", "left_anti").union(corrected)
        new_ids = upserts.filter(is_new).select("id", *feed.position).hint("rebalance")
        run_concurrently(
            table.spark,
            partial(add_rows, write_txn, merged, existing_rows.count() + insert_count),
            partial(add_ids, write_txn, new_ids, insert_count, feed),
            partial(
                add_rejects,
                write_txn,
                make_corrections_feed(feed),
                rejected.drop(RECORD_COL),
            ),
            partial(
                write_txn.append, CORRECTIONS_DATASET, upserts.select("id", outcome)
            ),
        )
    write_txn.drop(updates_by_part)
    write_txn.commit()


def make_corrections_feed(feed: Feed) -> Feed:
    """Return a renamed copy of the feed so rejected corrections are quarantined separately."""
    return replace(feed, name=f"{feed.name}_{CORRECTIONS_DATASET}")


def _reject_archived_ids(snapshot: Snapshot, validated: DataFrame) -> DataFrame:
    if not snapshot.parts(ARCHIVE_DATASET):
        return validated
    ids = validated.select(f"{RECORD_COL}.id")
    archived = prune_known_ids(
        snapshot.read(ARCHIVE_DATASET), ids, compute_id_footprint(ids)
    )
    archived = archived.toDF("_id").withColumn("_refusal", F.lit("archived_id"))
    return (
        null_safe_join(
            validated.withColumn("_id", F.col(f"{RECORD_COL}.id")),
            archived,
            ["_id"],
            "left",
        )
        .withColumn(REJECT_REASON_COL, F.coalesce(REJECT_REASON_COL, "_refusal"))
        .select(*validated.columns)
    )


def _find_new_or_changed_records(snapshot: Snapshot, records: DataFrame) -> DataFrame:
    """Return new or changed records with the stored row's ``part`` (null for new records)."""
    footprint = compute_id_footprint(records)
    candidates = read_rows_with_part(snapshot).filter(footprint.covers("id"))
    stored = prefilter_by_keys(candidates, records.select("id"), footprint.rows)
    return (
        records.join(
            stored.select("id", "part", F.struct(*FIELDS).alias("stored")), "id", "left"
        )
        .filter(~F.struct(*FIELDS).eqNullSafe(F.col("stored")))
        .drop("stored")
    )


def redrive_long_states(
    table: TransactionTable, feed: Feed, processing_time: datetime | None = None
) -> int:
    """Reload a feed's rows quarantined only for an overlong state, setting the state to null.

    These are mostly foreign sales with a country name in the state field. Recovered rows are
    removed from quarantine, and the rejected value is logged in the ``recovered`` dataset.
    Returns the number of rows recovered.
    """
    write_txn = table.begin()
    quarantine = quarantine_dataset_name(feed)
    if not write_txn.parts(quarantine):
        return 0
    position_cols = ["table_version", *feed.position]
    rejected = write_txn.read(quarantine)
    candidates = feed.to_records(
        rejected.filter(F.col(REJECT_REASON_COL) == "too_long_merchant_state").drop(
            REJECT_REASON_COL
        )
    )
    null_state_record = F.col(RECORD_COL).withField(
        "merchant_state", F.lit(None).cast("string")
    )
    repaired = screen(candidates.withColumn(RECORD_COL, null_state_record))
    with admit(repaired, position_cols, read_id_index(write_txn)) as batch:
        count = batch.report.rows_written
        if count:
            recovered = batch.accepted.select(*position_cols)
            audit_log = candidates.join(recovered, position_cols, "left_semi").select(
                f"{RECORD_COL}.id",
                *position_cols,
                F.col(f"{RECORD_COL}.merchant_state").alias("refused_state"),
            )
            run_concurrently(
                table.spark,
                partial(
                    add_rows,
                    write_txn,
                    with_processing_timestamp(batch.accepted, processing_time),
                    count,
                ),
                partial(add_ids, write_txn, batch.new_ids, count, feed),
                partial(
                    write_txn.append,
                    quarantine,
                    rejected.join(recovered, position_cols, "left_anti"),
                ),
                partial(write_txn.append, RECOVERED_DATASET, audit_log),
            )
            write_txn.drop(write_txn.parts(quarantine))
            write_txn.commit(entry=asdict(batch.report))
    return count


def repair_zips(table: TransactionTable) -> int:
    """Repair ZIP codes that were parsed as numbers, logging the old values in ``zip_repairs``.

    Returns the number of rows changed.
    """
    write_txn = table.begin()
    needs_repair = repair_zip(F.col("zip")) != F.col("zip")
    part_stats = (
        read_rows_with_part(write_txn)
        .groupBy("part")
        .agg(F.count("*").alias("rows"), F.count_if(needs_repair).alias("repairs"))
        .filter(F.col("repairs") > 0)
        .collect()
    )
    if part_stats:
        rows = read_rows(write_txn, [stats.part for stats in part_stats])
        audit_log = rows.filter(needs_repair).select(
            "id", F.col("zip").alias("old_zip")
        )
        repaired = rows.withColumn("zip", repair_zip(F.col("zip")))
        run_concurrently(
            table.spark,
            partial(
                add_rows, write_txn, repaired, sum(stats.rows for stats in part_stats)
            ),
            partial(write_txn.append, ZIP_REPAIRS_DATASET, audit_log),
        )
        write_txn.drop(stats.part for stats in part_stats)
        write_txn.commit()
    return sum(stats.repairs for stats in part_stats)


def archive_chunks(table: TransactionTable, cutoff: datetime) -> int:
    """Move the chunks that end at or before ``cutoff`` to the ``archive`` dataset.

    The copy and the delete are committed atomically, so each row is always in exactly one place.
    Archived ids stay in the id index, so a replay cannot reinsert them. Returns the number of
    chunks archived.
    """
    write_txn = table.begin()
    chunks = parts_by_chunk(write_txn)
    expired = [
        parts for chunk, parts in chunks.items() if chunk < format_chunk_start(cutoff)
    ]
    if expired:
        parts = [part for chunk_parts in expired for part in chunk_parts]
        rows = read_rows(write_txn, parts)
        add_rows(write_txn, rows, rows.count(), ARCHIVE_DATASET)
        write_txn.drop(parts)
        write_txn.commit()
    return len(expired)


def correction_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert ``batch_rows`` into the populated table and return every row with its outcome."""
    table = filled_table(spark, data_dir)
    upsert_corrections(table, load_dataset(spark, data_dir, "batch_rows"), BATCH_FEED)
    outcomes = table.snapshot().read(CORRECTIONS_DATASET)
    return (
        table.read()
        .select(*FIELDS)
        .join(outcomes, "id", "left")
        .fillna("unchanged", "outcome")
    )


def quarantine_redrive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``batch_rows`` into the populated table, redrive rejects and return recovered rows."""
    table = filled_table(spark, data_dir)
    table.load(load_dataset(spark, data_dir, "batch_rows"), BATCH_FEED)
    base_version = table.snapshot().version
    redrive_long_states(table, BATCH_FEED)
    audit_log = table.snapshot().read(
        RECOVERED_DATASET, "id bigint, row_no bigint, refused_state string"
    )
    recovered = table.written_since(base_version).join(audit_log, "id")
    return recovered.select(
        "id", "row_no", "date", "client_id", "merchant_id", "amount", "refused_state"
    )


def stored_zip_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair ZIP codes in the populated table and return the old and newly stored values."""
    table = filled_table(spark, data_dir)
    base_version = table.snapshot().version
    repair_zips(table)
    audit_log = table.snapshot().read(ZIP_REPAIRS_DATASET, "id bigint, old_zip string")
    repaired = table.written_since(base_version).join(audit_log, "id")
    return repaired.select("id", "date", "old_zip", F.col("zip").alias("new_zip"))


def chunk_compaction(
    spark: SparkSession,
    data_dir: str,
    target_bytes: int = TARGET_FILE_BYTES,
    num_appends: int = 3,
) -> DataFrame:
    """Append the history in processing-time batches, compact it and return per-chunk stats."""
    history = load_history(spark, data_dir)
    table = create_empty_table(spark)
    append_no = assign_time_slices(history, "processing_timestamp", num_appends)
    for i in range(num_appends):
        write_txn = table.begin()
        import_history(write_txn, history.filter(append_no == i))
        write_txn.commit()
    fragmented = table.read().withColumn("file", F.input_file_name())
    table.compact(target_bytes)
    compacted = table.read().withColumn("file", F.input_file_name())
    stats_before = fragmented.groupBy(CHUNK_COL).agg(
        F.count_distinct("file").alias("files_before")
    )
    stats_after = compacted.groupBy(CHUNK_COL).agg(
        F.count("*").alias("txn_count"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
        total().alias("total_amount"),
        F.count_distinct("file").alias("files_after"),
    )
    return stats_after.join(stats_before, CHUNK_COL).select(
        CHUNK_COL,
        "txn_count",
        "min_id",
        "max_id",
        "total_amount",
        "files_before",
        "files_after",
    )


def chunk_retention(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2024, 4, 1)
) -> DataFrame:
    """Archive the populated table's expired chunks and return stats per chunk and storage tier."""
    table = filled_table(spark, data_dir)
    archive_chunks(table, cutoff)
    archived = (
        table.snapshot()
        .read(ARCHIVE_DATASET, CHUNKED_SCHEMA)
        .withColumn("tier", F.lit("archived"))
    )
    tiered_rows = table.read().withColumn("tier", F.lit("live")).unionByName(archived)
    return tiered_rows.groupBy(CHUNK_COL, "tier").agg(
        F.count("*").alias("txn_count"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        total().alias("total_amount"),
    )
