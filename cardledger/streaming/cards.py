"""Streaming status and alerts per card.

Rows can arrive arbitrarily late, so state is never evicted and no watermark is set. The status job
keeps one entry per card in RocksDB. State that grows with transaction volume is stored in Parquet,
and each batch reads only the subset selected by its ``AddressLookup``.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardledger.functions.clock import (
    DAY,
    MINUTE,
    epoch_day,
    floor_time,
    interval_seconds,
    seconds_between,
)
from cardledger.functions.money import total
from cardledger.operators.feeds import BATCH_FEED
from cardledger.operators.keyed import can_broadcast, null_safe_join, prefilter_by_keys
from cardledger.operators.reach import ADDRESS, ADDRESS_LAYOUT, AddressLookup, address
from cardledger.session import cached, run_concurrently, new_scratch_path, unless_chosen
from cardledger.sources.datasets import load_history
from cardledger.sources.store import Change, Store
from cardledger.sources.upserts import UpsertTable
from cardledger.streaming.replay import replay_batches, replay_history
from cardledger.streaming.sink import (
    SERVICE_SETTINGS,
    ROCKSDB_STATE_CONF,
    StreamSettings,
    start_stream,
    start_upsert_stream,
)

CARD_STATUS = UpsertTable(
    "card_status",
    "card_id string, txn_count bigint, total_amount decimal(20,2), first_date timestamp_ntz,"
    " last_id bigint, last_date timestamp_ntz, last_merchant_id string, last_amount decimal(10,2)",
    keys=["card_id"],
)
BURST_ALERTS = UpsertTable(
    "burst_alerts",
    "card_id string, window_start timestamp_ntz, txn_count bigint, total_amount decimal(20,2)",
    keys=["card_id", "window_start"],
)

CARD_PROFILES_DATASET = "card_profiles"
HISTORY_ALERTS_DATASET = "history_alerts"
HISTORY_ALERT_SCHEMA = (
    "row_no bigint, id bigint, card_id string, unknown_card boolean, new_state boolean,"
    " record_amount boolean"
)

REFUND_PAIRS_DATASET = "refund_pairs"
REFUND_PAIR_SCHEMA = (
    "purchase_id bigint, refund_id bigint, card_id string, merchant_id string,"
    " amount decimal(10,2), gap_seconds bigint"
)

_HALF_WINDOW_SECONDS = 5 * MINUTE


def start_card_status(
    txns: DataFrame, store: Store, settings: StreamSettings = SERVICE_SETTINGS
) -> StreamingQuery:
    """Maintain each card's totals and latest transaction. Late rows never overwrite newer ones."""
    latest_txn_cols = ("date", "id", "merchant_id", "amount")
    latest_txn = F.max(F.struct(*latest_txn_cols))
    status_df = (
        txns.filter(F.isnotnull("card_id"))
        .groupBy("card_id")
        .agg(
            F.count("*").alias("txn_count"),
            total().alias("total_amount"),
            F.min("date").alias("first_date"),
            *(latest_txn[name].alias(f"last_{name}") for name in latest_txn_cols),
        )
    )
    with unless_chosen(txns.sparkSession, ROCKSDB_STATE_CONF):
        return start_upsert_stream(status_df, store, CARD_STATUS, settings)


def start_burst_alerts(
    txns: DataFrame,
    store: Store,
    settings: StreamSettings = SERVICE_SETTINGS,
    min_uses: int = 4,
) -> StreamingQuery:
    """Alert on cards used at least ``min_uses`` times in a ten-minute sliding window.

    Windows slide every five minutes. Each batch is stored as partial aggregates per card and
    five-minute bucket, which are used to recompute the windows that later batches affect.
    """
    bucket_start = F.col("span")
    slide = interval_seconds(_HALF_WINDOW_SECONDS)
    agg_exprs = (
        F.sum("txn_count").alias("txn_count"),
        total("total_amount").alias("total_amount"),
    )

    def build_address(timestamp: Column) -> Column:
        return address(epoch_day(timestamp), "card_id")

    def write_batch(change: Change, batch_df: DataFrame) -> None:
        with cached(
            batch_df.groupBy(ADDRESS, "card_id", "span").agg(*agg_exprs)
        ) as new_buckets:
            adjacent_addresses = F.array_distinct(
                F.array(
                    build_address(bucket_start - slide),
                    build_address(bucket_start + slide),
                )
            )
            lookup = AddressLookup.of(
                new_buckets.select(F.explode(adjacent_addresses).alias(ADDRESS))
            )
            existing_buckets = lookup.within(change.read("uses", new_buckets.schema))
            alerts = (
                _union_with_new_flag(new_buckets, existing_buckets)
                .withColumn(
                    "window_start",
                    F.explode(F.array(bucket_start - slide, bucket_start)),
                )
                .groupBy("card_id", "window_start")
                .agg(*agg_exprs, F.bool_or("is_new").alias("is_new"))
                .filter(F.col("is_new") & (F.col("txn_count") >= min_uses))
            )
            run_concurrently(
                store.spark,
                partial(BURST_ALERTS.upsert, change, alerts.drop("is_new")),
                partial(
                    change.append, "uses", new_buckets, ADDRESS_LAYOUT, lookup.rows
                ),
            )

    card_txns = txns.filter(F.isnotnull("card_id")).select(
        build_address(F.col("date")).alias(ADDRESS),
        "card_id",
        floor_time(F.col("date"), _HALF_WINDOW_SECONDS).alias("span"),
        F.lit(1).alias("txn_count"),
        F.col("amount").alias("total_amount"),
    )
    return start_stream(card_txns, store, write_batch, BURST_ALERTS.name, settings)


def _union_with_new_flag(new_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    return new_df.withColumn("is_new", F.lit(True)).union(
        existing_df.withColumn("is_new", F.lit(False))
    )


def save_card_profiles(store: Store, history: DataFrame) -> None:
    """Overwrite the profiles with each card's maximum amount and distinct merchant states."""
    profiles = (
        history.filter(F.isnotnull("card_id"))
        .groupBy("card_id", "merchant_state")
        .agg(F.max("amount").alias("amount"))
        .groupBy("card_id")
        .agg(
            F.max("amount").alias("greatest"),
            F.collect_list("merchant_state").alias("states"),
        )
    )
    change = store.begin()
    change.drop(change.parts(CARD_PROFILES_DATASET))
    change.append(CARD_PROFILES_DATASET, profiles)
    change.commit()


def start_history_alerts(
    rows: DataFrame, store: Store, settings: StreamSettings = SERVICE_SETTINGS
) -> StreamingQuery:
    """Alert on unknown cards, new states or record-high amounts, per ``save_card_profiles``."""
    profiles = store.snapshot().read(CARD_PROFILES_DATASET)
    (entry_count,) = profiles.agg(F.sum(F.size("states") + 1)).first()
    should_broadcast = can_broadcast(store.spark, entry_count or 0)
    amount = F.col("amount")
    alert_rules = {
        "unknown_card": F.isnull("states"),
        "new_state": ~F.array_contains("states", F.col("merchant_state")),
        "record_amount": (amount > 0) & (amount > F.col("greatest")),
    }
    flags = [
        condition.eqNullSafe(True).alias(name)
        for name, condition in alert_rules.items()
    ]

    def write_batch(change: Change, batch_df: DataFrame) -> None:
        if should_broadcast:
            lookup_df = F.broadcast(profiles)
        else:
            lookup_df = prefilter_by_keys(
                profiles, batch_df.select("card_id"), batch_df.count()
            )
        joined_df = null_safe_join(batch_df, lookup_df, ["card_id"], "left")
        alerts = joined_df.select("row_no", "id", "card_id", *flags).filter(
            " OR ".join(alert_rules)
        )
        change.append(HISTORY_ALERTS_DATASET, alerts)

    card_txns = BATCH_FEED.storable(rows).filter(F.isnotnull("card_id"))
    card_txns = card_txns.select("row_no", "id", "card_id", "merchant_state", "amount")
    return start_stream(card_txns, store, write_batch, HISTORY_ALERTS_DATASET, settings)


def start_refund_pairs(
    txns: DataFrame,
    store: Store,
    settings: StreamSettings = SERVICE_SETTINGS,
    within_days: int = 7,
) -> StreamingQuery:
    """Match purchases to refunds of the same amount, emitting each pair once both legs arrive."""
    amount, period = F.col("amount"), F.col("period")
    legs = (
        txns.select("id", "date", "card_id", "merchant_id", "amount")
        .dropna()
        .filter(amount != 0)
        .withColumn("period", F.floor(epoch_day(F.col("date")) / within_days))
    )

    def build_address(target_period: Column, signed_amount: Column) -> Column:
        return address(
            target_period, "card_id", "merchant_id", signed_amount.cast("double")
        )

    def write_batch(change: Change, batch_df: DataFrame) -> None:
        with cached(batch_df):
            # A refund falls in the same period as its purchase or in the next one.
            candidate_addresses = (
                build_address(period + offset, -amount)
                for offset in (0, F.signum(amount))
            )
            lookup = AddressLookup.of(
                batch_df.select(F.explode(F.array(*candidate_addresses)).alias(ADDRESS))
            )
            pairs = _match_refund_pairs(
                batch_df,
                lookup.within(change.read("legs", batch_df.schema)),
                within_days,
            )
            run_concurrently(
                store.spark,
                partial(change.append, REFUND_PAIRS_DATASET, pairs),
                partial(
                    change.append, "legs", batch_df, ADDRESS_LAYOUT, lookup.rows // 2
                ),
            )

    legs = legs.withColumn(ADDRESS, build_address(period, amount))
    return start_stream(legs, store, write_batch, REFUND_PAIRS_DATASET, settings)


def _match_refund_pairs(
    new_df: DataFrame, existing_df: DataFrame, within_days: int
) -> DataFrame:
    """Return the purchase-refund pairs with at least one leg in ``new_df``.

    The join key includes a period of ``within_days`` days, which limits fan-out on high-volume
    cards. Only refunds, the smaller side, are replicated: once for each ``period`` and ``is_new``
    value that a matching purchase could have.
    """
    legs = _union_with_new_flag(new_df, existing_df)
    amount = F.col("amount")
    period = F.col("period")
    leg = F.struct("id", "date")
    purchases = legs.filter(amount > 0).withColumn("purchase", leg)
    purchase_is_new_values = F.when(F.col("is_new"), F.lit([True, False])).otherwise(
        F.lit([True])
    )
    refunds = (
        legs.filter(amount < 0)
        .withColumns({"refund": leg, "amount": -amount})
        .withColumn("period", F.explode(F.array(period - 1, period)))
        .withColumn("is_new", F.explode(purchase_is_new_values))
    )
    purchased_at = F.col("purchase.date")
    refunded_at = F.col("refund.date")
    return (
        purchases.join(
            refunds, ["card_id", "merchant_id", "amount", "period", "is_new"]
        )
        .filter(
            (refunded_at - purchased_at).between(
                interval_seconds(0), interval_seconds(within_days * DAY)
            )
        )
        .select(
            F.col("purchase.id").alias("purchase_id"),
            F.col("refund.id").alias("refund_id"),
            "card_id",
            "merchant_id",
            "amount",
            seconds_between(purchased_at, refunded_at).alias("gap_seconds"),
        )
    )


def read_refund_pairs(store: Store) -> DataFrame:
    """Read the pairs that ``start_refund_pairs`` has matched so far."""
    return store.snapshot().read(REFUND_PAIRS_DATASET, REFUND_PAIR_SCHEMA)


def stream_card_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay transactions with one restart; return each card's totals and latest transaction."""
    replay = replay_history(
        spark, data_dir, "id", "date", "card_id", "merchant_id", "amount"
    )
    return CARD_STATUS.read_newest(replay.run(start_card_status, restart=True))


def stream_card_burst_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay transactions and return alerts for cards used many times within ten minutes."""
    replay = replay_history(spark, data_dir, "date", "card_id", "amount")
    return BURST_ALERTS.read_newest(replay.run(start_burst_alerts))


def stream_history_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay ``batch_rows`` and flag unknown cards, new merchant states and record-high amounts."""
    store = Store(spark, new_scratch_path(spark, "history-alerts"))
    save_card_profiles(store, load_history(spark, data_dir))
    replay_batches(spark, data_dir).run(start_history_alerts, store)
    return store.snapshot().read(HISTORY_ALERTS_DATASET, HISTORY_ALERT_SCHEMA)


def stream_refund_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay transactions and match purchases to full refunds, regardless of arrival order."""
    replay = replay_history(
        spark, data_dir, "id", "date", "card_id", "merchant_id", "amount"
    )
    return read_refund_pairs(replay.run(start_refund_pairs))
