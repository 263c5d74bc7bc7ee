"""Run each streaming ingest step in isolation over a full input table."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.operators.constraints import check_not_null
from cardledger.operators.feeds import MESSAGE_FEED
from cardledger.operators.records import from_fields
from cardledger.schema import REJECT_REASON_COL
from cardledger.session import new_scratch_path
from cardledger.sources.datasets import create_empty_table
from cardledger.sources.store import Change, Store
from cardledger.sources.table import CHUNK_COL
from cardledger.sources.topic import MESSAGE_SCHEMA, FolderTopic
from cardledger.streaming.batches import start_batch_merge
from cardledger.streaming.ingest import start_ingest
from cardledger.streaming.replay import Replay, replay_batches, replay_topic
from cardledger.streaming.sink import (
    DRAIN_SETTINGS,
    FAILED_BATCHES_DATASET,
    ZERO_INTERVAL_SETTINGS,
    start_append_stream,
    start_stream,
)


def _copy_topic(spark: SparkSession, replay: Replay) -> DataFrame:
    store = Store(spark, new_scratch_path(spark, "topic-copy"))
    messages_df = FolderTopic(spark, replay.path).subscribe()
    replay.feed(
        start_append_stream(messages_df, store, "messages", ZERO_INTERVAL_SETTINGS)
    )
    received_df = store.snapshot().read("messages", MESSAGE_SCHEMA)
    return received_df.select(
        *MESSAGE_FEED.position, F.md5("value").alias("payload_md5")
    )


def followed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``topic_messages`` received by a subscriber that joins before any are sent."""
    return _copy_topic(spark, replay_topic(spark, data_dir))


def backlog_and_new_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained backlog and new messages received by a subscriber that joins halfway."""
    replay = replay_topic(spark, data_dir, slices=2)
    replay.release()
    return _copy_topic(spark, replay)


def rows_written_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that each batch of ``batch_rows`` adds to an initially empty table."""
    table = replay_batches(spark, data_dir).run(
        start_batch_merge, create_empty_table(spark)
    )
    return table.log("batch_id bigint, rows_written bigint").drop("version")


def batches_past_a_failing_writer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of each row of ``batch_rows`` when the writer fails on a null ID or date.

    The sink quarantines the entire failed batch and the stream continues.
    """

    def write_strict(txn: Change, batch_df: DataFrame) -> None:
        txn.append(
            "rows",
            batch_df.filter(
                F.isnull(
                    F.assert_true(F.isnull(REJECT_REASON_COL), F.col(REJECT_REASON_COL))
                )
            ),
        )

    replay = replay_batches(spark, data_dir)
    store = Store(spark, new_scratch_path(spark, "strict"))
    checked_df = check_not_null(from_fields(replay.stream())).select(
        "row_no", "batch_id", REJECT_REASON_COL
    )
    settings = replace(ZERO_INTERVAL_SETTINGS, on_error="quarantine")
    replay.feed(start_stream(checked_df, store, write_strict, "strict", settings))
    snapshot = store.snapshot()
    schema = "row_no bigint, batch_id bigint"
    written_df = snapshot.read("rows", schema).withColumn("status", F.lit("written"))
    failed_df = snapshot.read(FAILED_BATCHES_DATASET, schema).withColumn(
        "status", F.lit("failed")
    )
    return written_df.union(failed_df)


def drained_topic_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all retained ``topic_messages`` and return the resulting table."""
    replay = replay_topic(spark, data_dir, slices=1)
    table = create_empty_table(spark)
    replay.release()
    start_ingest(
        FolderTopic(spark, replay.path).subscribe(), table, DRAIN_SETTINGS
    ).awaitTermination()
    return table.read().drop("processing_timestamp", CHUNK_COL)
