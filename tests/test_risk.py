"""Boundary tests for risk checks against hand-computed results."""

import math
import statistics
from datetime import timedelta

from cardledger.plans import reads, risk
from cardledger.streaming import cards
from tests.support import (
    NOON,
    assert_same_rows,
    to_datetime,
    batch_rows,
    collect_rows,
    txn,
)

HOUR, DAY = 3_600, 86_400


def seconds_after_noon(seconds: float):
    return to_datetime(NOON) + timedelta(seconds=seconds)


def test_double_charge_window_is_exactly_two_minutes(spark, data_folder, at_both_sizes):
    txns = [
        txn(2),
        txn(1),
        txn(3, seconds_after_noon(120)),
        txn(4, seconds_after_noon(240.000001)),
        txn(5, seconds_after_noon(241.9)),
    ]
    txns += [txn(6, amount=10.01), txn(7, merchant_id="m2")]
    for base_id in (10, 20):
        txns += [
            txn(base_id, amount=-10),
            txn(base_id + 1, amount=0),
            txn(base_id + 2, card_id=None),
        ]
    result_df = risk.double_charges(spark, data_folder(stored_txns=txns))
    assert collect_rows(result_df, "id", "previous_id", "gap_seconds") == [
        (2, 1, 0),
        (3, 2, 120),
        (5, 4, 1),
    ]


def test_refund_matches_latest_purchase_covering_its_amount(
    spark, data_folder, at_both_sizes
):
    purchases = [
        txn(1, amount=50),
        txn(2, amount=20),
        txn(3, seconds_after_noon(DAY), amount=5),
    ]
    purchases.append(txn(4, card_id=None))
    refunds = [
        txn(10, seconds_after_noon(30 * DAY), amount=-20),
        txn(11, seconds_after_noon(30 * DAY), amount=-20.01),
        txn(12, seconds_after_noon(30 * DAY + 1), amount=-20),
        txn(0, seconds_after_noon(DAY), amount=-5),
        txn(14, seconds_after_noon(-1), amount=-5),
        txn(15, amount=-5, card_id=None),
    ]
    result_df = risk.refund_matching(
        spark, data_folder(stored_txns=purchases + refunds)
    )
    matches = dict(collect_rows(result_df, "refund_id", "purchase_id"))
    assert matches == {10: 2, 11: 1, 12: None, 0: 3, 14: None, 15: None}


def test_velocity_windows_span_exactly_one_hour_and_one_day(
    spark, data_folder, at_both_sizes
):
    txns = [
        txn(1),
        txn(2, amount=None),
        txn(3, seconds_after_noon(HOUR), amount=-3),
        txn(4, seconds_after_noon(HOUR + 0.5)),
    ]
    txns += [
        txn(5, seconds_after_noon(DAY)),
        txn(6, seconds_after_noon(DAY + 1)),
        txn(7, card_id=None),
    ]
    assert collect_rows(
        risk.card_velocity(spark, data_folder(stored_txns=txns)).drop("card_id")
    ) == [
        (1, 0, 0, 0, None),
        (2, 1, 1, 10, 0),
        (3, 2, 2, 10, HOUR),
        (4, 1, 3, 7, 0),
        (5, 0, 4, 17, DAY - HOUR - 1),
        (6, 1, 3, 17, 1),
    ]


def test_state_hops_skip_blank_states_and_ignore_case_and_whitespace(
    spark, data_folder
):
    visits = [
        (0, "IA"),
        (0, " ia"),
        (5, None),
        (6, " "),
        (HOUR, "ny"),
        (2 * HOUR + 1, "TX"),
    ]
    txns = [
        txn(n, seconds_after_noon(offset), merchant_state=state)
        for n, (offset, state) in enumerate(visits)
    ]
    result_df = risk.card_state_hops(spark, data_folder(stored_txns=txns))
    assert collect_rows(result_df) == [(4, 1, "k1", "IA", "NY", HOUR)]


def test_outlier_requires_twenty_prior_purchases_with_nonzero_variance(
    spark, data_folder
):
    baseline = [9, 11] * 10
    histories = {"enough": baseline, "short": [*baseline[1:], -9, 0], "flat": [10] * 20}
    payments = [
        (c, amount) for c, amounts in histories.items() for amount in (*amounts, 14.11)
    ]
    payments += [("modest", amount) for amount in (*baseline, 14.10)]
    txns = [
        txn(n, client_id=client, amount=amount)
        for n, (client, amount) in enumerate(payments)
    ]
    result_df = risk.client_amount_outliers(spark, data_folder(stored_txns=txns)).drop(
        "amount"
    )
    assert_same_rows(
        result_df.collect(),
        [(20, "enough", 20, 10.0, 4.11 / statistics.stdev(baseline))],
    )


def test_read_request_range_includes_start_and_excludes_end(spark, data_folder):
    txns = [
        txn(1),
        txn(2, amount=None),
        txn(3, seconds_after_noon(1), amount=-4),
        txn(4, client_id=None),
    ]
    empty_result = (0, 0, None, None)
    expected = {
        ("client", "c1", None, None): (3, 6, 3, seconds_after_noon(1)),
        ("client", "c1", seconds_after_noon(0), seconds_after_noon(1)): (
            2,
            10,
            2,
            seconds_after_noon(0),
        ),
        ("merchant", "m1", None, seconds_after_noon(1)): (
            3,
            20,
            4,
            seconds_after_noon(0),
        ),
        ("merchant", "m1", seconds_after_noon(1), None): (
            1,
            -4,
            3,
            seconds_after_noon(1),
        ),
        ("client", "c1", seconds_after_noon(2), None): empty_result,
        ("client", "c1", seconds_after_noon(0), seconds_after_noon(0)): empty_result,
        ("client", "c1", seconds_after_noon(2), seconds_after_noon(0)): empty_result,
        ("Client", "c1", None, None): empty_result,
        ("merchant", "c1", None, None): empty_result,
        ("client", None, None, None): empty_result,
    }
    data_dir = data_folder(
        stored_txns=txns, read_requests=[(n, *r) for n, r in enumerate(expected)]
    )
    actual = collect_rows(reads.bulk_read_requests(spark, data_dir))
    assert [row[1:] for row in actual] == list(expected.values())


def test_history_alerts_compare_normalized_values_against_stored_rows_only(
    spark, data_folder
):
    overrides = [
        {"amount": 10.004, "merchant_state": "IA  "},
        {"amount": 10.005, "merchant_state": "nan"},
        {"amount": math.nan, "merchant_state": "ia"},
        {"card_id": "new"},
        {"card_id": "new"},
        {"card_id": "blank"},
        {"card_id": "nan"},
        {"card_id": "new", "date": None},
    ]
    stored = [txn(1), txn(2, card_id="blank", amount=None, merchant_state=None)]
    data_dir = data_folder(
        stored_txns=stored,
        batch_rows=batch_rows({"id": 1} | fields for fields in overrides),
    )
    assert collect_rows(
        cards.stream_history_alerts(spark, data_dir).drop("id", "card_id")
    ) == [
        (1, False, False, True),
        (2, False, True, False),
        (3, True, False, False),
        (4, True, False, False),
        (5, False, True, False),
    ]
