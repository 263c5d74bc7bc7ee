"""Run the live tables and alerts as services over exactly the transactions stored in a table.

A stream cannot read the table's own folders, which also contain uncommitted and rewritten files.
Instead, the ingest forwards inserted rows to a separate folder that any number of jobs can consume.
"""

import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from cardledger.schema import FIELDS_WITH_TIMESTAMP
from cardledger.session import new_scratch_path
from cardledger.sources.datasets import INPUT_SCHEMAS, create_empty_table
from cardledger.sources.folder import Folder
from cardledger.sources.store import Store
from cardledger.sources.table import TransactionTable, read_inserted_between
from cardledger.sources.topic import open_topic
from cardledger.streaming import cards, monitors, rollups, sessions
from cardledger.streaming.ingest import start_ingest
from cardledger.streaming.replay import StreamJob, replay_topic
from cardledger.streaming.sink import ZERO_INTERVAL_SETTINGS, StreamSettings


def forward_inserts(table: TransactionTable, path: str) -> None:
    """Append transactions inserted since the last call to ``path``; the first call writes them all.

    Each increment is published by an atomic rename and named after the last table version it
    covers. The folder thus acts as its own checkpoint, so a crash cannot lose or duplicate rows.
    Corrections are not forwarded.
    """
    folder = Folder(table.spark, path)
    latest_snapshot = table.snapshot()
    forwarded_version = max(map(int, folder.names()), default=0)
    if forwarded_version < latest_snapshot.version:
        staging_dir = f"_draft-{uuid.uuid4().hex}"
        inserted_rows = read_inserted_between(
            table.snapshot(forwarded_version), latest_snapshot
        )
        inserted_rows.select(*FIELDS_WITH_TIMESTAMP).write.parquet(
            folder.path(staging_dir)
        )
        folder.move(staging_dir, f"{latest_snapshot.version:012d}")


def enable_forwarding(
    settings: StreamSettings, table: TransactionTable, path: str
) -> StreamSettings:
    """Forward pending inserts now, and return settings that also forward after every batch."""

    def after_commit(batch_no: int, log_entry: dict) -> None:
        forward_inserts(table, path)
        if settings.after_commit:
            settings.after_commit(batch_no, log_entry)

    forward_inserts(table, path)
    return replace(settings, after_commit=after_commit)


def follow_forwarded(spark: SparkSession, path: str) -> DataFrame:
    """Return a stream of the transactions that ``forward_inserts`` writes to ``path``."""
    reader = spark.readStream.schema(INPUT_SCHEMAS["stored_txns"])
    return reader.parquet(path, recursiveFileLookup=True)


def _subscribe_to_topic(spark: SparkSession, address: str) -> DataFrame:
    return open_topic(spark, address).subscribe()


@dataclass(frozen=True)
class LiveJob:
    """Callables that start a live job, read its result, and open its source stream."""

    start: StreamJob
    read: Callable[[Store], DataFrame]
    follow: Callable[[SparkSession, str], DataFrame] = follow_forwarded


LIVE_JOBS = {
    "card-status": LiveJob(cards.start_card_status, cards.CARD_STATUS.read_newest),
    "burst-alerts": LiveJob(cards.start_burst_alerts, cards.BURST_ALERTS.read_newest),
    "refund-pairs": LiveJob(cards.start_refund_pairs, cards.read_refund_pairs),
    "sessions": LiveJob(sessions.start_sessions, sessions.read_sessions),
    "active-cards": LiveJob(
        monitors.start_active_cards, monitors.ACTIVE_CARDS.read_newest
    ),
    "feed-health": LiveJob(
        monitors.start_feed_health,
        monitors.FEED_HEALTH.read_newest,
        _subscribe_to_topic,
    ),
    "state-hours": LiveJob(
        rollups.start_state_hours, rollups.STATE_HOURS.read, _subscribe_to_topic
    ),
}


def ingest_to_card_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest ``topic_messages`` while a second stream updates card status from the stored rows."""
    replay = replay_topic(spark, data_dir, slices=2)
    table = create_empty_table(spark)
    forwarded_path = new_scratch_path(spark, "forwarded")
    store = Store(spark, new_scratch_path(spark, "card-status"))
    settings = enable_forwarding(ZERO_INTERVAL_SETTINGS, table, forwarded_path)
    status_query = cards.start_card_status(
        follow_forwarded(spark, forwarded_path), store, ZERO_INTERVAL_SETTINGS
    )
    try:
        replay.feed(start_ingest(replay.stream(), table, settings))
        status_query.processAllAvailable()
    finally:
        status_query.stop()
    return cards.CARD_STATUS.read_newest(store)
