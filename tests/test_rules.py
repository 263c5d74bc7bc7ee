"""Tests for table constraints: row-level validation and id uniqueness."""

import math
from decimal import Decimal

from cardledger.operators import admission
from cardledger.operators.admission import LoadReport, admit, deduplicate_by_id
from cardledger.operators.feeds import BATCH_FEED, EXPORT_FEED
from cardledger.operators.footprint import MAX_BLOCKS, MAX_RANGES, Footprint
from cardledger.operators.id_set import IdSet
from cardledger.plans.validation import list_violations
from tests.support import (
    batch_rows,
    make_df,
    collect_ids,
    get_physical_plan,
    collect_rows,
)


def collect_violations(spark, column, values) -> list[tuple]:
    df = make_df(
        spark, "batch_rows", batch_rows({"id": 1, column: value} for value in values)
    )
    return [
        row[1:]
        for row in collect_rows(list_violations(df), "row_no", column, "violations")
    ]


def test_amounts_round_half_away_from_zero_using_shortest_repr(spark):
    actual = collect_violations(
        spark, "amount", [1.005, 2.675, -0.125, 99999999.994, 1e-9]
    )
    assert actual == [
        (Decimal(text), "") for text in ("1.01", "2.68", "-0.13", "99999999.99", "0")
    ]


def test_amount_overflow_is_checked_after_rounding_and_nan_becomes_null(spark):
    actual = collect_violations(
        spark, "amount", [99999999.995, -1e8, math.inf, math.nan, None]
    )
    assert actual == [(None, "amount_overflow")] * 3 + [(None, "")] * 2


def test_length_limits_count_code_points_and_ignore_trailing_spaces(spark):
    actual = collect_violations(
        spark, "merchant_state", ["NY   ", "N  ", "😀😀", "nan", " NY", "NY\t", "NaN"]
    )
    valid_rows = [("NY", ""), ("N ", ""), ("😀😀", ""), (None, "")]
    assert actual == valid_rows + [(None, "too_long_merchant_state")] * 3


def test_all_violations_are_listed_in_order(spark):
    rows = batch_rows([{"id": None, "date": None, "zip": "1" * 11, "amount": 1e9}])
    actual = collect_rows(
        list_violations(make_df(spark, "batch_rows", rows)), "violations"
    )
    assert actual == [("null_id,null_date,too_long_zip,amount_overflow",)]


def test_parse_errors_take_precedence_over_null_violations(spark):
    raw_values = [
        ("x", "x", "x"),
        ("NA", "x", "x"),
        ("", None, "$5d"),
        (None, "", "1"),
        ("1", "", ""),
    ]
    rows = [
        dict(row_no=n, id=i, date=d, amount=a) for n, (i, d, a) in enumerate(raw_values)
    ]
    actual = collect_rows(
        EXPORT_FEED.screen(make_df(spark, "export_rows", rows)),
        "row_no",
        "reject_reason",
    )
    assert actual == list(
        enumerate(["bad_id", "bad_date", "bad_amount", "null_id", "null_date"])
    )


def test_deduplication_keeps_first_valid_row_and_rejects_existing_ids(
    spark, at_both_sizes
):
    rows = batch_rows(
        [{"id": 1, "merchant_state": "Italy"}, {"id": 1, "amount": 7.0}, {"id": 2}],
        [
            {"id": 1, "amount": 1.0},
            {"id": None},
            {"id": None},
            {"id": -3, "amount": None},
        ],
    )
    validated_df = BATCH_FEED.screen(make_df(spark, "batch_rows", rows))
    existing_ids_df = make_df(spark, "id bigint", [(2,), (9,)])
    with admit(validated_df, BATCH_FEED.position, existing_ids_df) as result:
        assert collect_rows(result.accepted, "row_no", "id") == [(1, 1), (6, -3)]
        assert collect_rows(result.new_ids, "row_no", "id") == [(1, 1), (6, -3)]
        assert collect_rows(result.rejected, "row_no", "reject_reason") == [
            (0, "too_long_merchant_state"),
            (2, "duplicate_id"),
            (3, "duplicate_id"),
            (4, "null_id"),
            (5, "null_id"),
        ]
        assert result.report == LoadReport(7, 3, 2, 2, Decimal(7))
    assert collect_ids(
        deduplicate_by_id(validated_df, BATCH_FEED.position, existing_ids_df).ok
    ) == [-3, 1]


def test_replay_with_few_new_ids_rebalances_to_stay_parallel(spark, monkeypatch):
    monkeypatch.setattr(admission, "ROWS_PER_TASK", 2)
    validated_df = BATCH_FEED.screen(
        make_df(spark, "batch_rows", batch_rows({"id": n} for n in range(6)))
    )
    with admit(validated_df, BATCH_FEED.position, IdSet.of(spark.range(5))) as result:
        assert "REBALANCE" in get_physical_plan(result.new_ids.coalesce(1))
        assert collect_ids(result.new_ids) == [5]


def test_empty_batch_reports_zero_counts(spark):
    validated_df = BATCH_FEED.screen(make_df(spark, "batch_rows", []))
    with admit(validated_df, BATCH_FEED.position, spark.range(3)) as result:
        assert result.report == LoadReport(0, 0, 0, 0, Decimal(0))


def test_footprint_ranges_exclude_gaps_between_values(spark):
    batch_df = make_df(spark, "id bigint", [(1,), (2,), (2,), (50,), (None,)])
    footprint = Footprint.of(batch_df, "id")
    assert footprint == Footprint(rows=5, filled=4, ranges=[(1, 2), (50, 50)])
    in_range_df = spark.range(99).filter(footprint.covers("id", margin=1))
    assert collect_ids(in_range_df) == [0, 1, 2, 3, 49, 50, 51]


def test_footprint_caps_range_count_and_covers_all_sparse_values(spark):
    for count in (3 * MAX_RANGES, 2 * MAX_BLOCKS):
        batch_df = spark.range(count).selectExpr("id * id AS id")
        footprint = Footprint.of(batch_df, "id")
        assert len(footprint.ranges) <= MAX_RANGES
        assert (
            footprint.rows == batch_df.filter(footprint.covers("id")).count() == count
        )
