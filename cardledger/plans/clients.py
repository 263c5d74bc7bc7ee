"""Client reports. Rows are aggregated by month first, so every window has one row per month."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardledger.functions.clock import month_index, month_start
from cardledger.functions.money import cast_to_total, purchase_total, refund_total
from cardledger.sources.datasets import load_history


def _get_client_txns_with_month(txns: DataFrame) -> DataFrame:
    return txns.filter(F.isnotnull("client_id")).withColumn(
        "month", month_start(F.col("date"))
    )


def build_monthly_statements(txns: DataFrame) -> DataFrame:
    """Build monthly client statements with a running total, filling gaps between active months."""
    monthly_totals = (
        _get_client_txns_with_month(txns)
        .groupBy("client_id", "month")
        .agg(
            F.count("*").alias("rows"),
            purchase_total().alias("purchases"),
            refund_total().alias("refunds"),
        )
    )
    client_window = Window.partitionBy("client_id").orderBy("month")
    net = F.col("purchases") - F.col("refunds")
    running_totals = monthly_totals.withColumns(
        {
            "closing": F.sum(net).over(client_window),
            "until": F.coalesce(
                F.add_months(F.lead("month").over(client_window), -1), "month"
            ),
        }
    )
    is_active = F.col("month_start") == F.col("month")
    months = F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH")))
    return running_totals.withColumn("month_start", months).select(
        "client_id",
        "month_start",
        F.when(is_active, F.col("rows")).otherwise(0).alias("txn_count"),
        cast_to_total(F.col("closing") - F.when(is_active, net).otherwise(0)).alias(
            "opening_total"
        ),
        cast_to_total(F.when(is_active, F.col("purchases"))).alias("purchase_amount"),
        cast_to_total(F.when(is_active, F.col("refunds"))).alias("refund_amount"),
        cast_to_total("closing").alias("closing_total"),
    )


def compute_cohort_retention(txns: DataFrame) -> DataFrame:
    """Compute monthly retention for client cohorts defined by first transaction month."""
    active_months = (
        _get_client_txns_with_month(txns).select("client_id", "month").distinct()
    )
    cohort_month = F.min("month").over(Window.partitionBy("client_id"))
    cohort_age = month_index(F.col("month")) - month_index(F.col("cohort_month"))
    return (
        active_months.withColumn("cohort_month", cohort_month)
        .groupBy("cohort_month", cohort_age.alias("months_since"))
        .agg(F.count("*").alias("active_clients"))
        .withColumn(
            "cohort_size",
            F.max("active_clients").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention", F.col("active_clients") / F.col("cohort_size"))
    )


def find_subscriptions(txns: DataFrame, min_months: int = 3) -> DataFrame:
    """Find runs of consecutive months in which a client paid a merchant the same amount."""
    keys = ["client_id", "merchant_id", "amount"]
    payments = _get_client_txns_with_month(txns).filter(
        (F.col("amount") > 0) & F.isnotnull("merchant_id")
    )
    # Gaps and islands: month index minus row number is constant across consecutive months.
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("month"))
    return (
        payments.groupBy(*keys, "month")
        .count()
        .withColumn("run", month_index(F.col("month")) - row_number)
        .groupBy(*keys, "run")
        .agg(
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            F.count("*").cast("int").alias("month_count"),
            F.sum("count").alias("txn_count"),
        )
        .filter(F.col("month_count") >= min_months)
        .drop("run")
    )


def client_monthly_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each client's monthly statement of purchases, refunds and a running total."""
    return build_monthly_statements(load_history(spark, data_dir))


def client_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retention for each monthly cohort of new clients."""
    return compute_cohort_retention(load_history(spark, data_dir))


def recurring_payments(
    spark: SparkSession, data_dir: str, min_months: int = 3
) -> DataFrame:
    """Detect subscriptions: the same amount paid to the same merchant in consecutive months."""
    return find_subscriptions(load_history(spark, data_dir), min_months)
