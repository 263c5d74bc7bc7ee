"""Tests comparing sketch-based estimates with exact results."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from cardledger.plans import estimates
from cardledger.streaming.monitors import stream_approx_active_cards
from tests.support import to_datetime, txn


def random_txns() -> list[dict]:
    """Generate transactions whose client and merchant cardinality exceeds sketch capacity.

    Includes late rows, a day with only null client and card ids, and a day with only empty ones.
    """
    rng, txns = random.Random(4), []
    for txn_id in range(30_000):
        holder_id = rng.choice(
            [None, "", *(str(rng.randrange(40_000)) for _ in range(8))]
        )
        merchants = ["large", "just in", "just out", None, str(txn_id)]
        txns.append(
            txn(
                txn_id,
                to_datetime("2024-01-30") + timedelta(hours=rng.randrange(96)),
                client_id=holder_id,
                card_id=holder_id,
                merchant_id=rng.choices(merchants, [30, 1.1, 0.6, 3, 65.3])[0],
                merchant_state=rng.choice(["NY", "ny", None]),
                amount=rng.choice([None, 0, -5, *[rng.lognormvariate(3, 1)] * 7]),
                processing_timestamp=to_datetime("2024-03-01")
                + timedelta(seconds=txn_id),
            )
        )
    null_holder_txn = txn(-1, "2024-05-05", client_id=None, card_id=None)
    return [*txns, null_holder_txn, txn(-2, "2024-06-06", client_id="", card_id="")]


@pytest.fixture(scope="module")
def txns() -> list[dict]:
    return random_txns()


def assert_close_counts(actual: dict, groups: dict[object, list]) -> None:
    assert actual.keys() == groups.keys()
    for key, (count, estimate) in actual.items():
        exact = len(set(groups[key]) - {None})
        assert count == len(groups[key])
        assert abs(estimate - exact) <= 0.05 * exact


def test_approx_active_clients_counts_distinct_clients_per_period(
    spark, data_folder, txns
):
    clients_by_period = defaultdict(list)
    first_day = min(row["date"] for row in txns).date()
    for row in txns:
        day = row["date"].date()
        for period in (("day", day), ("month", day.replace(day=1)), ("all", first_day)):
            clients_by_period[period].append(row["client_id"])
    result_df = estimates.approx_active_clients(spark, data_folder(stored_txns=txns))
    assert_close_counts(
        {row[:2]: row[2:] for row in result_df.collect()}, clients_by_period
    )


def test_approx_active_cards_counts_distinct_cards_across_batches(
    spark, data_folder, txns
):
    cards_by_day = defaultdict(list)
    for row in txns:
        cards_by_day[row["date"].date()].append(row["card_id"])
    result_df = stream_approx_active_cards(spark, data_folder(stored_txns=txns))
    assert_close_counts({row.day: row[1:] for row in result_df.collect()}, cards_by_day)


def test_approx_quantiles_are_within_rank_tolerance(spark, data_folder, txns):
    groups = defaultdict(list)
    for row in txns:
        if (row["amount"] or 0) > 0:
            groups[row["merchant_state"], row["date"].date().replace(day=1)].append(
                row["amount"]
            )
    actual = estimates.approx_amount_quantiles(
        spark, data_folder(stored_txns=txns)
    ).collect()
    assert {row[:2] for row in actual} == groups.keys()
    for state, month, count, *quantiles in actual:
        amounts = sorted(groups[state, month])
        assert count == len(amounts)
        for prob, estimate in zip((0.5, 0.95, 0.99), quantiles, strict=True):
            min_rank = math.floor((prob - 0.005) * count)
            max_rank = math.ceil((prob + 0.005) * count)
            assert estimate in amounts[max(min_rank - 1, 0) : max_rank]


def test_heavy_merchants_includes_only_merchants_above_threshold(
    spark, data_folder, txns
):
    counts = Counter(
        row["merchant_id"] for row in txns if row["merchant_id"] is not None
    )
    txn_count = counts.total()
    assert (
        counts["just out"] < 0.008 * txn_count and counts["just in"] >= 0.01 * txn_count
    )
    actual = estimates.approx_heavy_merchants(
        spark, data_folder(stored_txns=txns)
    ).collect()
    assert {row.merchant_id for row in actual} == {"large", "just in"}
    for merchant, estimate, total in actual:
        assert total == txn_count
        assert abs(estimate - counts[merchant]) <= 0.002 * txn_count


def test_heavy_merchants_is_empty_when_all_merchant_ids_are_null(spark, data_folder):
    folder = data_folder(stored_txns=[txn(1, merchant_id=None)])
    assert estimates.approx_heavy_merchants(spark, folder).collect() == []
