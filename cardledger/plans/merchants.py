"""Per-merchant reports. Rows are aggregated before sorting to limit skew from large merchants."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardledger.functions.clock import month_start
from cardledger.functions.money import (
    to_cents,
    purchase_total,
    refund_total,
    safe_ratio,
    total,
    cents_to_total,
)
from cardledger.operators.keyed import first_per_key, top_n_per_key
from cardledger.operators.ordered import compute_exact_quantiles
from cardledger.sources.datasets import load_history


def get_monthly_top_merchants(txns: DataFrame, n: int = 10) -> DataFrame:
    """Return each month's top ``n`` merchants by net turnover, with their share of its total."""
    txns_with_month = txns.dropna(subset="merchant_id").withColumn(
        "month_start", month_start(F.col("date"))
    )
    keys = ["month_start", "merchant_id"]
    totals = txns_with_month.groupingSets([keys, keys[:1]], *keys).agg(
        F.count("*").alias("txn_count"), total().alias("total_amount")
    )
    # The monthly subtotal row (null merchant_id) ranks first and is filtered out at the end.
    order_by = [F.isnotnull("merchant_id"), F.desc("total_amount"), "merchant_id"]
    ranked = top_n_per_key(totals, ["month_start"], order_by, n + 1, "place")
    month_total = F.first("total_amount").over(
        Window.partitionBy("month_start").orderBy("place")
    )
    return ranked.select(
        "month_start",
        (F.col("place") - 1).alias("merchant_rank"),
        "merchant_id",
        "txn_count",
        "total_amount",
        safe_ratio(F.col("total_amount"), month_total).alias("month_share"),
    ).filter(F.col("merchant_rank") > 0)


def compute_rolling_metrics(txns: DataFrame, window_days: int = 7) -> DataFrame:
    """Compute rolling turnover and exact distinct client counts per merchant and trading day.

    Each visit emits a positive delta on its date and a negative delta ``window_days`` later. The
    client count is decremented at the client's next visit instead, if that is sooner. A cumulative
    sum of the deltas then counts each client once without collecting sets of client ids.
    """
    visits = (
        txns.dropna(subset="merchant_id")
        .withColumn("spent", F.coalesce(to_cents(F.col("amount")), F.lit(0)))
        .groupBy(
            "merchant_id", "client_id", F.col("date").cast("date").alias("visited")
        )
        .agg(F.count("*").alias("rows"), F.sum("spent").alias("spent"))
    )
    visit_date = F.col("visited")
    txn_count = F.col("rows")
    amount_cents = F.col("spent")
    next_visit_date = F.lead(visit_date).over(
        Window.partitionBy("merchant_id", "client_id").orderBy(visit_date)
    )
    expiry_date = F.date_add(visit_date, window_days)
    zero = F.lit(0)
    client_delta = F.isnotnull("client_id").cast("int")

    def make_delta(*values: Column) -> Column:
        names = ("day", "txns", "amount", "clients")
        return F.struct(
            *(value.alias(name) for name, value in zip(names, values, strict=True))
        )

    deltas = F.array(
        make_delta(visit_date, txn_count, amount_cents, client_delta),
        make_delta(expiry_date, -txn_count, -amount_cents, zero),
        make_delta(F.least(expiry_date, "again"), zero, zero, -client_delta),
    )
    daily_deltas = (
        visits.withColumn("again", next_visit_date)
        .select("merchant_id", F.inline(deltas))
        .groupBy("merchant_id", "day")
        .agg(
            F.sum(F.when(F.col("txns") > 0, F.col("amount"))).alias("traded"),
            *(F.sum(name).alias(name) for name in ("txns", "amount", "clients")),
        )
    )
    cumulative_window = Window.partitionBy("merchant_id").orderBy("day")
    running_totals = daily_deltas.withColumns(
        {
            name: F.sum(name).over(cumulative_window)
            for name in ("txns", "amount", "clients")
        }
    )
    return running_totals.filter(F.isnotnull("traded")).select(
        "merchant_id",
        "day",
        cents_to_total(F.col("traded")).alias("day_amount"),
        cents_to_total(F.col("amount")).alias("week_amount"),
        F.col("txns").alias("week_txns"),
        F.col("clients").alias("week_clients"),
    )


def build_merchant_profiles(txns: DataFrame) -> DataFrame:
    """Return each merchant's activity, refunds, exact median purchase and most frequent city."""
    txns = txns.dropna(subset="merchant_id")
    activity = txns.groupBy("merchant_id").agg(
        F.count("*").alias("txn_count"),
        F.count_distinct("client_id").alias("client_count"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        purchase_total().alias("purchase_amount"),
        refund_total().alias("refund_amount"),
    )
    purchases = txns.filter(F.col("amount") > 0)
    medians = compute_exact_quantiles(
        purchases, ["merchant_id"], "amount", {"median_purchase": 0.5}
    )
    city_counts = (
        txns.dropna(subset="merchant_city")
        .groupBy("merchant_id", "merchant_city")
        .count()
    )
    top_cities = first_per_key(
        city_counts, ["merchant_id"], [F.desc("count"), "merchant_city"]
    ).select("merchant_id", F.col("merchant_city").alias("usual_city"))
    return activity.join(medians, "merchant_id", "left").join(
        top_cities, "merchant_id", "left"
    )


def top_merchants_monthly(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Rank the merchants with the highest net turnover in each month."""
    return get_monthly_top_merchants(load_history(spark, data_dir), n)


def merchant_rolling_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 7-day rolling turnover and exact distinct clients per merchant and trading day."""
    return compute_rolling_metrics(load_history(spark, data_dir))


def merchant_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build merchant profiles: activity, refunds, median purchase and most frequent city."""
    return build_merchant_profiles(load_history(spark, data_dir))
