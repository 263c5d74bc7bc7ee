"""Tests for running totals, previous-row lookups and quantiles against pure-Python references."""

import math
import random
from datetime import timedelta
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from cardledger.operators import ordered
from cardledger.operators.ordered import (
    EVENT_ORDER,
    SlicedWindow,
    compute_exact_quantiles,
    assign_time_slices,
    with_previous_row,
)
from tests.support import to_datetime, make_df, sort_rows, collect_rows, settings

SCHEMA = "id bigint, key string, date timestamp_ntz, value int"


def random_events() -> list[dict]:
    """Generate events with half on one hot key and tied timestamps spanning a DST transition."""
    rng = random.Random(1)
    return [
        {
            "id": event_id,
            "key": rng.choice(["hot"] * 4 + [None, "a", "b", f"only {event_id}"]),
            "date": to_datetime("2024-03-10 01:30")
            + timedelta(minutes=rng.randrange(120)),
            "value": rng.choice([None, None, -3, 1, 5, 8]),
        }
        for event_id in range(200)
    ]


EVENTS = random_events()


def preceding_events(event: dict, lookback_seconds: float = math.inf) -> list[dict]:
    """Return earlier same-key events with non-null values in the lookback window, oldest first."""
    return [
        other
        for other in sorted(EVENTS, key=lambda other: (other["date"], other["id"]))
        if other["key"] == event["key"]
        and (other["date"], other["id"]) < (event["date"], event["id"])
        and (event["date"] - other["date"]).total_seconds() <= lookback_seconds
        and other["value"] is not None
    ]


def sum_values(events: list[dict]) -> int:
    return sum(event["value"] for event in events)


def last_value(events: list[dict]) -> int | None:
    return events[-1]["value"] if events else None


@pytest.fixture
def events(spark):
    return make_df(spark, SCHEMA, EVENTS)


def test_look_back(events, at_both_sizes):
    value = F.col("value")
    window = SlicedWindow(events, ["key"], EVENT_ORDER)
    result_df = window.look_back(events, {"sum": value}, {"last": value})
    expected = [
        (e["id"], sum_values(preceding_events(e)), last_value(preceding_events(e)))
        for e in EVENTS
    ]
    assert collect_rows(result_df, "id", "sum", "last") == expected


def test_look_back_with_multilevel_slice_boundaries(events, as_if_large, monkeypatch):
    monkeypatch.setattr(ordered, "CUT_BITS", 2)
    result_df = SlicedWindow(events, ["key"], EVENT_ORDER).look_back(
        events, {"sum": F.col("value")}
    )
    assert collect_rows(result_df, "id", "sum") == [
        (e["id"], sum_values(preceding_events(e))) for e in EVENTS
    ]


def test_trailing_window_start_is_inclusive(events, at_both_sizes):
    value = F.col("value")
    totals = {"short": (value, 60), "long": (value, 1800)}
    result_df = SlicedWindow(events, ["key"], EVENT_ORDER).trailing(
        events, totals, {"last": value}
    )
    assert collect_rows(result_df, "id", "short", "long", "last") == [
        (
            e["id"],
            *(sum_values(preceding_events(e, s)) for s in (60, 1800)),
            last_value(preceding_events(e)),
        )
        for e in EVENTS
    ]


def test_previous_row_uses_global_order_without_partition_keys(events, at_both_sizes):
    result_df = with_previous_row(events, [], ["id"], ["id"]).selectExpr(
        "id", "previous.id AS before"
    )
    assert collect_rows(result_df) == [
        (n, n - 1 if n else None) for n in range(len(EVENTS))
    ]


def test_exact_quantiles(events, at_both_sizes):
    quantiles = {"low": 0.07, "median": 0.5, "most": 1.0}
    expected = []
    for key in {event["key"] for event in EVENTS if event["value"] is not None}:
        values = sorted(
            e["value"] for e in EVENTS if e["key"] == key and e["value"] is not None
        )
        ranks = (math.ceil(Fraction(str(q)) * len(values)) for q in quantiles.values())
        expected.append((key, *(values[rank - 1] for rank in ranks)))
    assert collect_rows(
        compute_exact_quantiles(events, ["key"], "value", quantiles)
    ) == sort_rows(expected)


def test_hot_key_is_spread_across_partitions(spark, as_if_large):
    skewed_df = spark.range(20_000).selectExpr("id", "if(id % 3 = 0, -1, id) AS key")
    with settings(
        spark, {"spark.sql.shuffle.partitions": 16, "spark.sql.adaptive.enabled": False}
    ):
        numbered_df = SlicedWindow(skewed_df, ["key"], ["id"]).look_back(
            skewed_df, {"place": F.lit(1)}
        )
        hot_key_df = numbered_df.withColumn("task", F.spark_partition_id()).filter(
            "key = -1 AND place >= 0"
        )
        partition_sizes = [
            size for _, size in hot_key_df.groupBy("task").count().collect()
        ]
    assert max(partition_sizes) < sum(partition_sizes) / 6


def test_time_slices_are_ordered_and_keep_ties_together(events):
    date_slices = collect_rows(
        events.select("date", assign_time_slices(events, "date", 3)).distinct()
    )
    slice_ids = [slice_id for _, slice_id in date_slices]
    assert len(date_slices) == len({event["date"] for event in EVENTS})
    assert slice_ids == sorted(slice_ids)
    assert set(slice_ids) == {0, 1, 2}
