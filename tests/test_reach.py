"""Tests for how much history a late-arriving batch reads, measured with Spark scan metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.operators import reach
from cardledger.operators.reach import (
    ADDRESS,
    ADDRESS_LAYOUT,
    MAX_ROWS_PER_PAGE,
    AddressLookup,
    address,
)
from tests.support import collect_ids

DAYS = 100


def with_address(df: DataFrame) -> DataFrame:
    return df.withColumn(ADDRESS, address(F.col("id") % DAYS - 5, "id"))


def saved_history(store, name: str, num_rows: int) -> DataFrame:
    transaction = store.begin()
    transaction.append(
        name, with_address(store.spark.range(num_rows, numPartitions=1)), ADDRESS_LAYOUT
    )
    transaction.commit()
    return store.snapshot().read(name)


def count_scanned_rows(df: DataFrame) -> int:
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_late_batch_scan_stays_bounded_as_history_grows(spark, store):
    lookup = AddressLookup.of(with_address(spark.range(DAYS)))
    for num_rows in (100_000, 1_000_000):
        history_df = saved_history(store, f"history_{num_rows}", num_rows)
        assert collect_ids(lookup.within(history_df)) == list(range(DAYS))
        assert (
            count_scanned_rows(history_df.filter(lookup.covers))
            <= DAYS * MAX_ROWS_PER_PAGE
        )


def test_falls_back_to_day_filter_above_max_lookups(
    spark, store, monkeypatch, at_both_sizes
):
    monkeypatch.setattr(reach, "MAX_LOOKUPS", 600)
    batch_df = with_address(spark.range(20_000).filter(f"id < 1000 OR id % {DAYS} = 7"))
    result_df = AddressLookup.of(batch_df).within(
        saved_history(store, "history", 30_000)
    )
    assert set(collect_ids(batch_df)) <= set(collect_ids(result_df))
    assert result_df.count() < 20_000
