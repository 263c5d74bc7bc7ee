"""Approximate aggregations using fixed-size sketches."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.functions.clock import month_start
from cardledger.functions.sketches import distinct_sketch
from cardledger.session import materialize_parquet
from cardledger.sources.datasets import load_history

# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# Keeps the count error below 0.05% of the total row count.
TRACKED_MERCHANTS = 6000
MERGE_GROUPS = 512


def build_daily_client_sketches(txns: DataFrame) -> DataFrame:
    """Compute the transaction count and an HLL sketch of client ids for each day."""
    return txns.groupBy(F.col("date").cast("date").alias("day")).agg(
        F.count("*").alias("txn_count"), distinct_sketch("client_id").alias("clients")
    )


def active_clients(daily_sketches: DataFrame) -> DataFrame:
    """Estimate daily, monthly and all-time distinct clients using only the daily sketches."""
    level = (
        F.when(F.grouping("month") == 1, "all")
        .when(F.grouping("day") == 1, "month")
        .otherwise("day")
    )
    periods = (
        daily_sketches.withColumns(
            {"month": month_start(F.col("day")), "first": F.col("day")}
        )
        .rollup("month", "day")
        .agg(
            level.alias("level"),
            F.min("first").alias("first"),
            F.sum("txn_count").alias("txn_count"),
            F.hll_sketch_estimate(F.hll_union_agg("clients")).alias("approx_clients"),
        )
    )
    period_start = F.coalesce("day", "month", "first").alias("period_start")
    return periods.select("level", period_start, "txn_count", "approx_clients")


def estimate_purchase_quantiles(txns: DataFrame) -> DataFrame:
    """Estimate the p50, p95 and p99 purchase amounts per state and month."""
    quantiles = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    estimates = F.percentile_approx(
        "amount", list(quantiles.values()), QUANTILE_ACCURACY
    )
    return (
        txns.filter(F.col("amount") > 0)
        .groupBy("merchant_state", month_start(F.col("date")).alias("month_start"))
        .agg(
            F.count("*").alias("purchase_count"),
            *(estimates[i].alias(name) for i, name in enumerate(quantiles)),
        )
    )


def find_frequent_merchants(txns: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find merchants with at least ``min_share`` of all rows, using a frequent-items sketch.

    The threshold is lowered by 10% so that sketch error cannot cause false negatives. Sketches are
    merged in two stages; a single stage would send one task a sketch from every input split.
    """
    threshold = 0.9 * min_share
    max_tracked = max(TRACKED_MERCHANTS, math.ceil(60 / min_share))
    partial_sketches = (
        txns.dropna(subset="merchant_id")
        .withColumn("merge_group", F.spark_partition_id() % MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(merchant_id, {max_tracked})").alias(
                "sketch"
            ),
            F.count("*").alias("rows"),
        )
    )
    # Group by a constant so that empty input yields no rows; Spark cannot combine zero sketches.
    merged = partial_sketches.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
        F.sum("rows").alias("total_rows"),
    )
    top_k = F.expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / threshold)})")
    counts = merged.select(
        F.inline(top_k).alias("merchant_id", "approx_count"), "total_rows"
    )
    return counts.filter(F.col("approx_count") >= threshold * F.col("total_rows"))


def approx_active_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, monthly and all-time active clients from materialized daily sketches."""
    sketches = build_daily_client_sketches(load_history(spark, data_dir))
    return active_clients(materialize_parquet(sketches, "daily-clients"))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of purchase amounts per state and month."""
    return estimate_purchase_quantiles(load_history(spark, data_dir))


def approx_heavy_merchants(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find heavy-hitter merchants by share of all transactions, using bounded memory."""
    return find_frequent_merchants(load_history(spark, data_dir), min_share)
