"""Queries on stored transactions by client, merchant, time range and recency."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.functions.money import total
from cardledger.operators.keyed import null_safe_join, top_n_per_key
from cardledger.operators.ordered import SlicedWindow
from cardledger.schema import FIELDS_WITH_TIMESTAMP
from cardledger.sources.datasets import (
    load_dataset,
    load_history,
    get_table_for_reading,
)
from cardledger.sources.table import get_latest_rows

_KEY = ("key_kind", "key_value")
_KEY_COLUMNS = {"client": "client_id", "merchant": "merchant_id"}


def filter_by_client(txns: DataFrame, client_id: str) -> DataFrame:
    """Return one client's transactions. The exact string match is pushed down to Parquet."""
    return txns.filter(F.col("client_id") == str(client_id))


def filter_by_merchant(txns: DataFrame, merchant_id: str) -> DataFrame:
    """Return one merchant's transactions. There is no shuffle, so large merchants cause no skew."""
    return txns.filter(F.col("merchant_id") == str(merchant_id))


def get_latest_client_txns(txns: DataFrame, n: int = 5) -> DataFrame:
    """Return each client's ``n`` latest transactions, breaking date ties by descending id."""
    client_txns = txns.filter(F.col("client_id").isNotNull())
    latest = top_n_per_key(
        client_txns, ["client_id"], [F.desc("date"), F.desc("id")], n, "recency_rank"
    )
    return latest.select(
        "client_id", "recency_rank", "id", "date", "merchant_id", "amount"
    )


def aggregate_read_requests(requests: DataFrame, txns: DataFrame) -> DataFrame:
    """Return the count, total amount and latest of the transactions matching each read request.

    A range join would duplicate a large merchant's rows for every request. Instead, range
    boundaries are sorted together with each key's transactions, and the running totals at the start
    of a range are subtracted from those at its end.
    """
    has_valid_range = F.coalesce(F.col("from_date") < F.col("to_date"), F.lit(True))
    has_key = F.col("key_kind").isin(*_KEY_COLUMNS) & F.isnotnull("key_value")
    valid_requests = requests.filter(has_key & has_valid_range)
    boundaries = _get_range_boundaries(valid_requests)

    key_cols = [F.col(column).alias(kind) for kind, column in _KEY_COLUMNS.items()]
    keyed_txns = txns.unpivot(["id", "date", "amount"], key_cols, *_KEY)
    keyed_txns = keyed_txns.withColumn("after_all", F.lit(False))
    matched_txns = null_safe_join(
        keyed_txns, valid_requests.select(*_KEY).distinct(), _KEY, "left_semi"
    )

    is_txn = F.isnotnull("id")
    key_window = SlicedWindow(
        keyed_txns.unionByName(boundaries, allowMissingColumns=True),
        _KEY,
        ["after_all", "date", "id"],
    )
    running_totals = key_window.look_back(
        matched_txns.unionByName(boundaries, allowMissingColumns=True),
        totals={"rows": F.when(is_txn, 1), "sum": F.col("amount")},
        latest={"newest": F.when(is_txn, F.struct("id", "date"))},
    )
    latest_txn = F.when(F.col("sign") == 1, F.col("newest"))
    aggregates = (
        running_totals.filter(~is_txn)
        .groupBy("request_id")
        .agg(
            F.sum(F.col("sign") * F.col("rows")).alias("txn_count"),
            total(F.col("sign") * F.col("sum")).alias("total_amount"),
            F.max(latest_txn["id"]).alias("latest_id"),
            F.max(latest_txn["date"]).alias("latest_date"),
        )
        .filter(F.col("txn_count") > 0)
    )
    results = requests.select("request_id").join(aggregates, "request_id", "left")
    return results.fillna(0, ["txn_count", "total_amount"])


def _get_range_boundaries(requests: DataFrame) -> DataFrame:
    """Return a start row (``sign`` -1) and an end row (+1) for each request's range.

    Nulls sort first, so a boundary (null id) precedes transactions with the same date, and an
    unbounded start (null date) precedes all transactions. An unbounded end is flagged with
    ``after_all`` so it sorts last.
    """
    endpoints = F.array(
        F.struct(F.lit(-1).alias("sign"), F.col("from_date").alias("date")),
        F.struct(F.lit(1).alias("sign"), F.col("to_date").alias("date")),
    )
    boundaries = requests.select("request_id", *_KEY, F.inline(endpoints))
    return boundaries.withColumn("after_all", (F.col("sign") == 1) & F.isnull("date"))


def client_lookup(
    spark: SparkSession, data_dir: str, client_id: str = "7"
) -> DataFrame:
    """Fetch all stored transactions of one client."""
    return filter_by_client(load_history(spark, data_dir), client_id)


def merchant_lookup(
    spark: SparkSession, data_dir: str, merchant_id: str = "42"
) -> DataFrame:
    """Fetch all stored transactions for one merchant."""
    return filter_by_merchant(load_history(spark, data_dir), merchant_id)


def time_range_scan(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2024, 2, 27, 12),
    end: datetime = datetime(2024, 3, 15),
) -> DataFrame:
    """Fetch the transactions in ``[start, end)``, scanning only the overlapping chunks."""
    return (
        get_table_for_reading(spark, data_dir)
        .time_range(start, end)
        .select(*FIELDS_WITH_TIMESTAMP)
    )


def latest_transactions(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Return the ``n`` latest stored transactions."""
    return get_latest_rows(load_history(spark, data_dir), n)


def latest_per_client(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the ``n`` latest transactions per client, for a recent-activity view."""
    return get_latest_client_txns(load_history(spark, data_dir), n)


def bulk_read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all ``read_requests`` in one pass over the stored transactions."""
    requests = load_dataset(spark, data_dir, "read_requests")
    return aggregate_read_requests(requests, load_history(spark, data_dir))
