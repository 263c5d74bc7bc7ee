"""Two write modes for micro-batches of typed records: row-level merge and all-or-nothing."""

from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardledger.operators.admission import (
    REPORT_SCHEMA,
    LoadReport,
    compute_id_footprint,
)
from cardledger.operators.enrich import with_processing_timestamp
from cardledger.operators.feeds import BATCH_FEED, Feed
from cardledger.operators.keyed import first_per_key
from cardledger.operators.records import flatten_struct
from cardledger.schema import FIELDS, REJECT_REASON_COL, PROCESSING_TS_COL
from cardledger.session import cached, run_concurrently
from cardledger.sources.store import Change
from cardledger.sources.table import (
    TransactionTable,
    add_ids,
    add_rows,
    insert_new,
    read_id_index,
    stored_count,
)
from cardledger.streaming.replay import replay_batches, prepare_replay_and_table
from cardledger.streaming.sink import (
    FAILED_BATCHES_DATASET,
    FAILURE_COLUMNS,
    SERVICE_SETTINGS,
    BatchRejectedError,
    StreamSettings,
    start_stream,
)


def _validate_and_timestamp(rows: DataFrame) -> DataFrame:
    return with_processing_timestamp(BATCH_FEED.screen(rows))


def start_batch_merge(
    rows: DataFrame,
    table: TransactionTable,
    settings: StreamSettings = SERVICE_SETTINGS,
) -> StreamingQuery:
    """Insert each batch's valid rows with new ids, quarantine the rest, and log the counts."""

    def write_batch(change: Change, batch_df: DataFrame) -> dict:
        return asdict(insert_new(change, batch_df, BATCH_FEED))

    return start_stream(
        _validate_and_timestamp(rows),
        table,
        write_batch,
        "batch-merge",
        settings,
        split_by="batch_id",
    )


def start_whole_batches(
    rows: DataFrame,
    table: TransactionTable,
    settings: StreamSettings = SERVICE_SETTINGS,
) -> StreamingQuery:
    """Write each batch all-or-nothing, like a database transaction.

    A single invalid row or duplicate id fails the batch. The batch is then saved with the error in
    ``failed_batches``, its ids are not indexed, and the stream continues.
    """

    def write_batch(change: Change, batch_df: DataFrame) -> dict:
        with cached(
            flatten_struct(
                batch_df,
                keep=[*BATCH_FEED.position, REJECT_REASON_COL, PROCESSING_TS_COL],
            )
        ) as records:
            footprint = compute_id_footprint(records)
            existing_ids = read_id_index(change).among(records, footprint)
            deduplicated_df = first_per_key(
                records, ["id"], BATCH_FEED.position
            ).filter(F.isnull(REJECT_REASON_COL))
            valid_df = deduplicated_df.join(existing_ids, "id", "left_anti")
            row_count = footprint.rows
            valid_count = valid_df.count()
            log_entry = {
                "row_count": row_count,
                "offending_rows": row_count - valid_count,
            }
            if valid_count < row_count:
                message = f"{row_count - valid_count} of {row_count} rows break the table's rules"
                raise BatchRejectedError(
                    message, log_entry | {"table_rows": stored_count(change)}
                )
            run_concurrently(
                table.spark,
                partial(add_rows, change, records, row_count),
                partial(add_ids, change, records, row_count),
            )
            return log_entry | {"table_rows": stored_count(change)}

    return start_stream(
        _validate_and_timestamp(rows),
        table,
        write_batch,
        "whole-batch",
        settings,
        split_by="batch_id",
    )


def recover_failed_batches(table: TransactionTable, feed: Feed) -> LoadReport | None:
    """Reprocess the failed batches of ``feed`` at row level; return None if there are none.

    A single commit inserts the valid new rows, quarantines the rest and clears those batches.
    """
    change = table.begin()
    parts = change.parts(FAILED_BATCHES_DATASET)
    if (
        not parts
        or feed.position[0]
        not in (failed_df := change.read(FAILED_BATCHES_DATASET)).columns
    ):
        return None
    is_from_feed = F.isnotnull(feed.position[0])
    # A replay without a checkpoint may have saved the same failed rows twice.
    rows = failed_df.filter(is_from_feed).dropDuplicates(list(feed.position))
    report = insert_new(change, rows.drop(*FAILURE_COLUMNS, PROCESSING_TS_COL), feed)
    if not failed_df.filter(~is_from_feed).isEmpty():
        change.append(FAILED_BATCHES_DATASET, failed_df.filter(~is_from_feed))
    change.drop(parts)
    change.commit(entry=asdict(report))
    return report


def batch_write_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge ``batch_rows`` into the preloaded table, and return each batch's write metrics."""
    replay, table = prepare_replay_and_table(replay_batches, spark, data_dir)
    replay.run(start_batch_merge, table)
    return table.log(f"batch_id bigint, {REPORT_SCHEMA}").drop("version")


def failed_batch_isolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``batch_rows`` to the preloaded table all-or-nothing; return each batch's status."""
    replay, table = prepare_replay_and_table(replay_batches, spark, data_dir)
    replay.run(start_whole_batches, table)
    return table.log(
        "batch_id bigint, status string, row_count bigint, offending_rows bigint, table_rows bigint"
    ).drop("version")


def failed_batch_salvage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``batch_rows`` all-or-nothing, then return the rows recovered from failed batches."""
    replay, table = prepare_replay_and_table(replay_batches, spark, data_dir)
    version_before_recovery = replay.run(start_whole_batches, table).snapshot().version
    recover_failed_batches(table, BATCH_FEED)
    return table.written_since(version_before_recovery).select(*FIELDS)
