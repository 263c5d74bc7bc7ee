"""Tests for dashboard, merchant and client reports against hand-computed results."""

from datetime import date

import pytest

from cardledger.plans import clients, dashboards, merchants
from tests.support import NOON, to_datetime, collect_rows, txn

JAN, FEB, MAR, APR = (date(2024, month, 1) for month in range(1, 5))


@pytest.fixture
def report(spark, data_folder):
    """Return a helper that collects a job's output for (date, field overrides) transactions."""

    def run_job(job, *txns: tuple[str, dict]) -> list[tuple]:
        stored = [
            txn(txn_id, time, **overrides)
            for txn_id, (time, overrides) in enumerate(txns)
        ]
        return collect_rows(job(spark, data_folder(stored_txns=stored)))

    return run_job


def make_payment(time: str, amount: float | None = 10, **overrides) -> tuple[str, dict]:
    return time, {"amount": amount, **overrides}


def test_hourly_series_has_24_hours_on_dst_transition_day(report):
    txns = [
        make_payment("2024-03-10 00:59"),
        make_payment("2024-03-10 00:00", -3, card_id=None),
    ]
    hours = report(
        dashboards.hourly_volume_series, *txns, make_payment("2024-03-11 00:00", 1)
    )
    assert hours[0] == (to_datetime("2024-03-10"), 2, 1, 7, 7)
    assert hours[1:24] == [
        (to_datetime(f"2024-03-10 {hour:02d}:00"), 0, 0, 0, 7) for hour in range(1, 24)
    ]
    assert hours[24:] == [(to_datetime("2024-03-11"), 1, 1, 1, 1)]


def test_heatmap_aggregates_across_years_and_rolls_up_months(report):
    sunday_txns = [
        make_payment("2023-01-01 09:00"),
        make_payment("2024-01-07 09:59", -4, use_chip=None),
    ]
    assert report(
        dashboards.weekday_hour_heatmap,
        *sunday_txns,
        make_payment("2024-02-04 09:30", None),
    ) == [
        (0, 1, 9, 3, 6, 3.0, 2),
        (1, 1, 9, 2, 6, 3.0, 1),
        (2, 1, 9, 1, 0, None, 1),
    ]


def test_growth_requires_positive_previous_month_total(report):
    amounts = {"2023-12-31": 10, "2024-01-01": -5, "2024-02-01": None, "2024-04-01": 2}
    txns = (
        make_payment(day, n, merchant_state=None, use_chip=n and n > 0)
        for day, n in amounts.items()
    )
    assert report(dashboards.state_monthly_trend, *txns) == [
        (None, date(2023, 12, 1), 1, 10, 1.0, None, None),
        (None, JAN, 1, -5, 0.0, 10, -1.5),
        (None, FEB, 1, 0, None, -5, None),
        (None, APR, 1, 2, 1.0, None, None),
    ]


def test_rollup_distinguishes_null_locations_from_subtotals(report):
    locations = [
        ("ia", " cañon", "a"),
        ("IA", "CAñON", "b"),
        ("IA", "", "a"),
        (" ", None, None),
    ]
    txns = (
        make_payment(NOON, merchant_state=s, merchant_city=c, client_id=n)
        for s, c, n in locations
    )
    assert report(dashboards.location_rollup, *txns) == [
        ("all", None, None, 4, 2, 40),
        ("city", None, None, 1, 0, 10),
        ("city", "IA", None, 1, 1, 10),
        ("city", "IA", "CAñON", 2, 2, 20),
        ("state", None, None, 1, 0, 10),
        ("state", "IA", None, 3, 2, 30),
    ]


def test_histogram_buckets_round_down(report):
    txns = [make_payment("2024-01-01", amount) for amount in (-0.01, 0, 9.99, 10, None)]
    txns += [
        make_payment("2024-01-01", merchant_city=" Online"),
        make_payment("2024-01-01", use_chip=None),
    ]
    assert report(dashboards.amount_histogram, *txns) == [
        ("chip", -10, 1, 0.25),
        ("chip", 0, 2, 0.75),
        ("chip", 10, 1, 1.0),
        ("online", 10, 1, 1.0),
        ("unknown", 10, 1, 1.0),
    ]


def test_top_merchants_breaks_ties_lexicographically(report):
    txns = [make_payment("2024-01-01", merchant_id=str(number)) for number in range(16)]
    txns += [
        make_payment("2024-01-01", 99, merchant_id=None),
        make_payment("2024-02-01", -1),
    ]
    top_ids = ["0", "1", "10", "11", "12", "13", "14", "15", "2", "3"]
    january = [
        (JAN, rank, merchant, 1, 10, 1 / 16) for rank, merchant in enumerate(top_ids, 1)
    ]
    assert report(merchants.top_merchants_monthly, *txns) == [
        *january,
        (FEB, 1, "m1", 1, -1, None),
    ]


def test_rolling_week_spans_seven_calendar_days_and_counts_distinct_clients(report):
    visits = [
        (1, "a", 1),
        (1, "b", 2),
        (2, "a", None),
        (7, "a", 4),
        (8, None, 8),
        (15, "b", 16),
    ]
    txns = (
        make_payment(f"2024-01-{day:02d}", amount, client_id=client)
        for day, client, amount in visits
    )
    weeks = report(merchants.merchant_rolling_week, *txns)
    assert [(day.day, *metrics) for _, day, *metrics in weeks] == [
        (1, 3, 3, 2, 2),
        (2, 0, 3, 3, 2),
        (7, 4, 7, 4, 2),
        (8, 8, 12, 3, 1),
        (15, 16, 16, 1, 1),
    ]


def test_merchant_summary_uses_lower_median_and_breaks_city_mode_ties_by_name(report):
    sales = [
        (1, "b"),
        (2, "b"),
        (3, "B"),
        (9, "B"),
        (-4, None),
        (0, None),
        (None, None),
    ]
    txns = [
        make_payment("2024-01-01", amount, merchant_city=city) for amount, city in sales
    ]
    txns.append(
        make_payment(
            "2024-02-01", -1, merchant_id="m2", merchant_city=None, client_id=None
        )
    )
    assert report(merchants.merchant_summary, *txns) == [
        (
            "m1",
            7,
            1,
            to_datetime("2024-01-01"),
            to_datetime("2024-01-01"),
            15,
            4,
            2,
            "B",
        ),
        (
            "m2",
            1,
            0,
            to_datetime("2024-02-01"),
            to_datetime("2024-02-01"),
            0,
            1,
            None,
            None,
        ),
    ]


def test_statement_carries_balance_through_inactive_months(report):
    txns = [
        make_payment("2024-01-31 23:59"),
        make_payment("2024-03-01", -4),
        make_payment("2024-03-02", None),
    ]
    assert report(
        clients.client_monthly_statement,
        *txns,
        make_payment("2024-05-01", client_id=None),
    ) == [
        ("c1", JAN, 1, 0, 10, 0, 10),
        ("c1", FEB, 0, 10, 0, 0, 10),
        ("c1", MAR, 2, 10, 0, 4, 6),
    ]


def test_cohort_retention_counts_distinct_returning_clients(report):
    visits = [("a", 1), ("b", 1), ("a", 3), ("a", 3), ("c", 3), (None, 2)]
    txns = (
        make_payment(f"2024-0{month}-01", None, client_id=client)
        for client, month in visits
    )
    expected = [(JAN, 0, 2, 2, 1.0), (JAN, 2, 1, 2, 0.5), (MAR, 0, 1, 1, 1.0)]
    assert report(clients.client_cohort_retention, *txns) == expected


def test_missed_month_ends_recurring_payment_streak(report):
    txns = [make_payment(f"2024-0{month}-28") for month in (1, 2, 2, 3, 5, 6)] + [
        make_payment("2024-04-28", 10.01)
    ]
    txns += [make_payment(f"2024-0{month}-28", -10) for month in (1, 2, 3)]
    assert report(clients.recurring_payments, *txns) == [
        ("c1", "m1", 10, JAN, MAR, 3, 4)
    ]
