"""Dashboard metrics: transaction volume by time, location and amount.

All window functions run over aggregates whose row count is bounded by the calendar or amount type.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardledger.functions.clock import (
    HOUR,
    HOURS_PER_DAY,
    floor_time,
    month_start,
    interval_seconds,
)
from cardledger.functions.money import safe_ratio, total
from cardledger.functions.text import is_online, place_name
from cardledger.operators.enrich import with_calendar
from cardledger.sources.datasets import load_history


def compute_hourly_volume(txns: DataFrame) -> DataFrame:
    """Compute volume and a rolling 24-hour total for every hour from first to last transaction."""
    hourly_totals = txns.groupBy(floor_time(F.col("date"), HOUR).alias("hour")).agg(
        F.count("*").alias("rows"),
        F.count_distinct("card_id").alias("cards"),
        F.sum("amount").alias("amount"),
    )
    hour_steps = F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_DAY - 1))).alias("step")
    offset = interval_seconds(HOUR) * F.col("step")
    is_source_hour = F.col("step") == 0
    # Explode each hour into the 24 rolling windows that contain it to avoid a global sort.
    series = (
        hourly_totals.select("*", hour_steps)
        .groupBy((F.col("hour") + offset).alias("hour_start"))
        .agg(
            F.sum(F.when(is_source_hour, F.col("rows"))).alias("txn_count"),
            F.sum(F.when(is_source_hour, F.col("cards"))).alias("card_count"),
            total(F.when(is_source_hour, F.col("amount"))).alias("total_amount"),
            total().alias("trailing_amount"),
        )
    )
    first_ts, last_ts = F.col("first"), F.col("last")
    hour_spine = (
        txns.agg(F.min("date").alias("first"), F.max("date").alias("last"))
        .withColumn(
            "day", F.explode(F.sequence(first_ts.cast("date"), last_ts.cast("date")))
        )
        .select("*", hour_steps)
        .withColumn("hour_start", F.col("day").cast("timestamp_ntz") + offset)
        .filter(F.col("hour_start").between(floor_time(first_ts, HOUR), last_ts))
        .select("hour_start")
    )
    return hour_spine.join(series, "hour_start", "left").fillna(0)


def build_activity_heatmap(txns: DataFrame) -> DataFrame:
    """Aggregate activity by month, weekday and hour; month 0 is the rollup of all months."""
    cells = (
        with_calendar(txns)
        .groupBy("month", "day_of_week", "hour_of_day")
        .agg(
            F.count("*").alias("rows"),
            F.count("amount").alias("priced"),
            F.sum("amount").alias("amount"),
            F.count_if("use_chip").alias("chips"),
        )
    )
    return (
        cells.withColumn("month", F.explode(F.array("month", F.lit(0))))
        .groupBy("month", "day_of_week", "hour_of_day")
        .agg(
            F.sum("rows").alias("txn_count"),
            total().alias("total_amount"),
            safe_ratio(F.sum("amount"), F.sum("priced")).alias("mean_amount"),
            F.sum("chips").alias("chip_count"),
        )
    )


def compute_state_trends(txns: DataFrame) -> DataFrame:
    """Compute each state's monthly total amount, chip share and month-over-month growth."""
    monthly = txns.groupBy(
        "merchant_state", month_start(F.col("date")).alias("month_start")
    ).agg(
        F.count("*").alias("txn_count"),
        total().alias("total_amount"),
        safe_ratio(F.count_if("use_chip"), F.count("use_chip")).alias("chip_share"),
    )
    state_window = Window.partitionBy("merchant_state").orderBy("month_start")
    is_consecutive = F.lag("month_start").over(state_window) == F.add_months(
        "month_start", -1
    )
    previous_amount = F.col("previous_amount")
    return monthly.withColumn(
        "previous_amount",
        F.when(is_consecutive, F.lag("total_amount").over(state_window)),
    ).withColumn(
        "growth", safe_ratio(F.col("total_amount") - previous_amount, previous_amount)
    )


def rollup_by_location(txns: DataFrame) -> DataFrame:
    """Compute totals and exact distinct client counts at each ``level``: city, state and all."""
    locations = txns.select(
        place_name(F.col("merchant_state")).alias("state"),
        place_name(F.col("merchant_city")).alias("city"),
        "client_id",
        "amount",
        F.lit(True).alias("is_txn"),
    )
    # Add an uncounted placeholder row so that empty input still produces a grand total.
    placeholder = txns.sparkSession.range(1, numPartitions=1).select(
        F.lit(False).alias("is_txn")
    )
    locations = locations.unionByName(placeholder, allowMissingColumns=True)
    level = (
        F.when(F.grouping("state") == 1, "all")
        .when(F.grouping("city") == 1, "state")
        .otherwise("city")
    )
    totals = locations.rollup("state", "city").agg(
        level.alias("level"),
        F.count_if("is_txn").alias("txn_count"),
        F.count_distinct("client_id").alias("client_count"),
        total().alias("total_amount"),
    )
    return totals.filter("txn_count > 0 OR level = 'all'").select(
        "level", "state", "city", "txn_count", "client_count", "total_amount"
    )


def build_amount_histogram(txns: DataFrame, width: int = 10) -> DataFrame:
    """Build a histogram of amounts in buckets of ``width`` dollars for each sales channel."""
    channel = (
        F.when(is_online(F.col("merchant_city")), "online")
        .when(F.col("use_chip"), "chip")
        .when(~F.col("use_chip"), "no_chip")
        .otherwise("unknown")
    )
    bucket = F.floor(F.col("amount") / width).cast("bigint") * width
    buckets = (
        txns.filter(F.isnotnull("amount"))
        .groupBy(channel.alias("channel"), bucket.alias("bucket_low"))
        .agg(F.count("*").alias("txn_count"))
    )
    window = Window.partitionBy("channel")
    running_count = F.sum("txn_count").over(window.orderBy("bucket_low"))
    return buckets.withColumn(
        "cumulative_share", running_count / F.sum("txn_count").over(window)
    )


def hourly_volume_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly volume, with empty hours zero-filled and a rolling 24-hour total."""
    return compute_hourly_volume(load_history(spark, data_dir))


def weekday_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a heatmap of card activity by month, weekday and hour."""
    return build_activity_heatmap(load_history(spark, data_dir))


def state_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly trends in total amount and chip usage for each state."""
    return compute_state_trends(load_history(spark, data_dir))


def location_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up transactions by state and city for a drill-down map."""
    return rollup_by_location(load_history(spark, data_dir))


def amount_histogram(spark: SparkSession, data_dir: str, width: int = 10) -> DataFrame:
    """Report the distribution of amounts for online, chip and other sales."""
    return build_amount_histogram(load_history(spark, data_dir), width)
