"""Streaming feed metrics. Their state grows with the time range covered, not with data volume."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardledger.functions.clock import (
    DAY,
    HOUR,
    chunk_start,
    floor_time,
    interval_seconds,
    wall_clock,
)
from cardledger.functions.sketches import distinct_sketch
from cardledger.operators.feeds import MESSAGE_FEED
from cardledger.operators.records import CORRUPT_JSON_REASON
from cardledger.schema import REJECT_REASON_COL
from cardledger.sources.store import Change, Store
from cardledger.sources.upserts import UpsertTable
from cardledger.streaming.replay import replay_batches, replay_history, replay_topic
from cardledger.streaming.sink import (
    SERVICE_SETTINGS,
    StreamSettings,
    start_stream,
    start_upsert_stream,
)

FEED_HEALTH = UpsertTable(
    "feed_health",
    "hour_start timestamp_ntz, message_count bigint, empty_count bigint, corrupt_count bigint,"
    " unstorable_count bigint, good_count bigint, fault_share double",
    keys=["hour_start"],
)
ACTIVE_CARDS = UpsertTable(
    "active_cards", "day date, txn_count bigint, approx_cards bigint", keys=["day"]
)

LATENESS_THRESHOLDS = {"late_1h": HOUR, "late_1d": DAY, "late_7d": 7 * DAY}
LATENESS_SCHEMA = (
    "batch_id bigint, dated_rows bigint, high_mark timestamp_ntz, late_1h bigint, late_1d bigint,"
    " late_7d bigint, old_chunks bigint"
)


def start_feed_health(
    messages: DataFrame, store: Store, settings: StreamSettings = SERVICE_SETTINGS
) -> StreamingQuery:
    """Count empty, corrupt, invalid and valid messages per arrival hour."""
    category = (
        F.when(F.isnull("value") | (F.length("value") == 0), "empty")
        .when(F.col(REJECT_REASON_COL) == CORRUPT_JSON_REASON, "corrupt")
        .when(F.isnotnull(REJECT_REASON_COL), "unstorable")
        .otherwise("good")
    )
    categories = ("empty", "corrupt", "unstorable", "good")
    message_count = F.col("message_count")
    hourly_counts = (
        MESSAGE_FEED.screen(messages)
        .select(
            floor_time(F.col("appended_at"), HOUR).alias("hour_start"),
            category.alias("kind"),
        )
        .groupBy("hour_start")
        .agg(
            F.count("*").alias("message_count"),
            *(
                F.count_if(F.col("kind") == name).alias(f"{name}_count")
                for name in categories
            ),
        )
        .withColumn(
            "fault_share", (message_count - F.col("good_count")) / message_count
        )
    )
    return start_upsert_stream(hourly_counts, store, FEED_HEALTH, settings)


def start_active_cards(
    txns: DataFrame, store: Store, settings: StreamSettings = SERVICE_SETTINGS
) -> StreamingQuery:
    """Estimate daily distinct cards using one fixed-size HyperLogLog sketch per day."""
    daily_counts = txns.groupBy(F.col("date").cast("date").alias("day")).agg(
        F.count("*").alias("txn_count"),
        F.hll_sketch_estimate(distinct_sketch("card_id")).alias("approx_cards"),
    )
    return start_upsert_stream(daily_counts, store, ACTIVE_CARDS, settings)


def start_lateness_log(
    rows: DataFrame, store: Store, settings: StreamSettings = SERVICE_SETTINGS
) -> StreamingQuery:
    """Log per-batch counts of late rows and of the older chunks they affect.

    Lateness is relative to the high-water mark: the latest event time in earlier batches.
    """

    def write_batch(write_txn: Change, batch: DataFrame) -> dict:
        high_water_mark = write_txn.state.get("high_mark")
        date = F.col("date")
        max_date = (
            wall_clock(datetime.fromisoformat(high_water_mark))
            if high_water_mark
            else date
        )
        metrics = batch.agg(
            F.count(date).alias("dated_rows"),
            F.max(F.greatest(date, max_date)).alias("next_mark"),
            *(
                F.count_if(max_date - date > interval_seconds(lag)).alias(name)
                for name, lag in LATENESS_THRESHOLDS.items()
            ),
            F.count_distinct(
                F.when(chunk_start(date) < chunk_start(max_date), chunk_start(date))
            ).alias("old_chunks"),
        )
        log_entry = metrics.first().asDict() | {"high_mark": high_water_mark}
        if next_high_water_mark := log_entry.pop("next_mark"):
            write_txn.state["high_mark"] = next_high_water_mark.isoformat()
        return log_entry

    event_times = rows.select("batch_id", "date")
    return start_stream(
        event_times, store, write_batch, "lateness", settings, split_by="batch_id"
    )


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``topic_messages`` and return hourly counts of empty, corrupt and invalid messages."""
    return FEED_HEALTH.read_newest(replay_topic(spark, data_dir).run(start_feed_health))


def stream_approx_active_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily distinct cards from streamed transactions, with fixed-size state per day."""
    store = replay_history(spark, data_dir, "date", "card_id").run(start_active_cards)
    return ACTIVE_CARDS.read_newest(store)


def stream_late_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late rows and the older chunks they affect for each batch in ``batch_rows``."""
    store = replay_batches(spark, data_dir).run(start_lateness_log)
    return store.log(LATENESS_SCHEMA).drop("version")
