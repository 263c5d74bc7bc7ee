"""The main flow: from a topic of JSON messages into the transactions table."""

from collections.abc import Mapping
from dataclasses import asdict, replace
from datetime import datetime

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardledger.functions.money import total
from cardledger.operators.enrich import with_processing_timestamp
from cardledger.operators.feeds import EXPORT_FEED, MESSAGE_FEED, Feed
from cardledger.plans.loading import export_as_csv, publish_export
from cardledger.schema import REJECT_REASON_COL, TABLE_COLUMNS
from cardledger.session import new_scratch_path
from cardledger.sources.csv_files import read_export
from cardledger.sources.datasets import create_empty_table
from cardledger.sources.store import Change
from cardledger.sources.table import CHUNK_COL, TransactionTable, insert_new, origins
from cardledger.sources.topic import MESSAGE_SCHEMA, FolderTopic, open_topic
from cardledger.streaming.replay import replay_topic, prepare_replay_and_table
from cardledger.streaming.sink import (
    DRAIN_SETTINGS,
    SERVICE_SETTINGS,
    ZERO_INTERVAL_SETTINGS,
    StreamSettings,
    start_stream,
)


def start_ingest(
    messages: DataFrame,
    table: TransactionTable,
    settings: StreamSettings = SERVICE_SETTINGS,
    clock: datetime | None = None,
) -> StreamingQuery:
    """Decode, check, enrich and store a stream of topic messages.

    Each message ends up exactly once in the table or in its quarantine, also across restarts. Per
    id the first valid message to arrive is stored. Every batch logs a ``LoadReport``.
    """

    def write(change: Change, batch: DataFrame) -> dict:
        return asdict(insert_new(change, batch, MESSAGE_FEED))

    stamped = with_processing_timestamp(MESSAGE_FEED.screen(messages), clock)
    return start_stream(stamped, table, write, "ingest", settings)


def read_dead_letters(table: TransactionTable) -> DataFrame:
    """The refused messages with their position, original bytes and first reason."""
    return table.quarantine(
        MESSAGE_FEED, f"{MESSAGE_SCHEMA}, {REJECT_REASON_COL} string"
    )


def read_message_outcomes(table: TransactionTable) -> DataFrame:
    """Where each consumed message is: ``stored``, with id and amount, or ``quarantined``."""
    position = ("partition_no", "offset_no")
    sources = origins(
        table.snapshot(), "partition_no bigint, offset_no bigint"
    ).dropna()
    stored = table.read().join(sources, "id").withColumn("outcome", F.lit("stored"))
    quarantined = read_dead_letters(table).select(
        *position, F.lit("quarantined").alias("outcome")
    )
    return stored.select(*position, "outcome", "id", "amount").unionByName(
        quarantined, allowMissingColumns=True
    )


def load_export_through_topic(
    spark: SparkSession,
    csv_path: str,
    topic_address: str,
    table_root: str,
    order_column: str | None = None,
    feed: Feed = EXPORT_FEED,
) -> TransactionTable:
    """The whole flow from a clean start: create the table, publish the export, consume the topic.

    A topic or table that is in use is an error, never emptied. Rows that cannot be published are
    kept in ``<table_root>/unreadable``. An error in any stage is raised.
    """
    topic = open_topic(spark, topic_address)
    if not topic.read().isEmpty():
        raise FileExistsError(f"the topic {topic_address} already holds messages")
    export = read_export(spark, csv_path, order_column)
    table = TransactionTable.create(spark, table_root)
    publish_export(export, topic, table.folder.path("unreadable"), feed)
    start_ingest(topic.subscribe(), table, DRAIN_SETTINGS).awaitTermination()
    return table


def topic_to_table_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow a topic while ``topic_messages`` arrive in it, and return the table that results."""
    replay = replay_topic(spark, data_dir, slices=2)
    table = create_empty_table(spark)
    replay.feed(
        start_ingest(
            FolderTopic(spark, replay.path).subscribe(), table, ZERO_INTERVAL_SETTINGS
        )
    )
    return table.read().select(*TABLE_COLUMNS)


def csv_to_table_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the CSV export through a new topic into a new table, and return the table."""
    run = new_scratch_path(spark, "end-to-end")
    csv_path = export_as_csv(spark, data_dir)
    table = load_export_through_topic(
        spark, csv_path, f"{run}/topic", f"{run}/table", "row_no"
    )
    return table.read().drop("processing_timestamp", CHUNK_COL)


class _DrillStop(Exception):
    """Ends a stream on purpose, at the worst moment."""


def ingest_restart_recovery(
    spark: SparkSession, data_dir: str, stop_after: int = 1
) -> DataFrame:
    """A recovery drill: the fate of every message when the ingest dies and is restarted.

    The stream is ended after batch ``stop_after`` is written and before its progress is recorded,
    so the restart runs that batch again. The remaining messages arrive afterwards.
    """

    def stop(batch_no: int, _entry: Mapping) -> None:
        if batch_no == stop_after:
            raise _DrillStop

    replay = replay_topic(spark, data_dir)
    table = create_empty_table(spark)
    try:
        replay.feed(
            start_ingest(
                replay.stream(),
                table,
                replace(ZERO_INTERVAL_SETTINGS, after_commit=stop),
            )
        )
    except StreamingQueryException as error:
        if _DrillStop.__name__ not in str(error):
            raise
    replay.feed(start_ingest(replay.stream(), table, ZERO_INTERVAL_SETTINGS))
    return read_message_outcomes(table)


def topic_replay_into_filled_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the whole topic twice into the filled table, each time without saved progress.

    Returns each chunk's size and total, and how many of its rows the topic added.
    """
    replay, table = prepare_replay_and_table(replay_topic, spark, data_dir, slices=1)
    history = table.read().groupBy(CHUNK_COL).agg(F.count("*").alias("history_count"))
    replay.release()
    for _ in range(2):
        afresh = replace(DRAIN_SETTINGS, checkpoint=new_scratch_path(spark, "progress"))
        start_ingest(replay.stream(), table, afresh).awaitTermination()
    chunks = (
        table.read()
        .groupBy(CHUNK_COL)
        .agg(F.count("*").alias("txn_count"), total().alias("sum"))
    )
    return chunks.join(history, CHUNK_COL, "left").select(
        CHUNK_COL,
        "txn_count",
        (F.col("txn_count") - F.coalesce("history_count", F.lit(0))).alias(
            "added_count"
        ),
        F.col("sum").alias("total_amount"),
    )


def dead_letter_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``topic_messages`` into the filled table, and list those that it could not take."""
    replay, table = prepare_replay_and_table(replay_topic, spark, data_dir, slices=2)
    replay.run(start_ingest, table)
    size = F.length("value").cast("bigint").alias("payload_bytes")
    return read_dead_letters(table).select(
        "partition_no", "offset_no", REJECT_REASON_COL, size
    )
