"""Tests for client and merchant graph jobs against brute-force reference results."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise

import pytest

from cardledger.operators import overlap
from cardledger.operators.overlap import find_top_overlaps
from cardledger.plans.networks import (
    fraud_link_distance,
    linked_client_groups,
    merchant_flow_rank,
)
from tests.support import (
    NOON,
    assert_same_rows,
    to_datetime,
    make_df,
    collect_rows,
    txn,
)


def holdings(*pairs) -> list[dict]:
    return [
        txn(n, client_id=client, card_id=card) for n, (client, card) in enumerate(pairs)
    ]


def make_chain_edges(clients: list[str]) -> list[tuple]:
    return [(client, f"{a}-{b}") for a, b in pairwise(clients) for client in (a, b)]


def test_long_card_chain_forms_one_connected_component(spark, data_folder):
    linked_clients = [str(number) for number in range(99, 130)]
    unlinked_pairs = [
        ("a", None),
        ("b", None),
        ("c", "own"),
        ("c", "own"),
        (None, "own"),
        (None, "99-100"),
    ]
    result_df = linked_client_groups(
        spark,
        data_folder(
            stored_txns=holdings(*make_chain_edges(linked_clients), *unlinked_pairs)
        ),
    )
    singletons = [("a", "a", 1, 0), ("b", "b", 1, 0), ("c", "c", 1, 1)]
    assert_same_rows(
        result_df.collect(),
        [(client, "100", 31, 30) for client in linked_clients] + singletons,
    )


def test_fraud_distance_uses_latest_non_null_label(spark, data_folder):
    txns = holdings(
        ("z", None),
        ("a", None),
        ("cleared", None),
        (None, "z-p"),
        *make_chain_edges([*"zpqra"]),
    )
    earlier = to_datetime("2024-02-01")
    later = to_datetime("2024-03-01")
    labels = [
        (0, earlier, True),
        (0, later, None),
        (1, earlier, True),
        (1, earlier, False),
    ]
    labels += [
        (2, earlier, True),
        (2, later, False),
        (3, earlier, True),
        (999, earlier, True),
    ]
    result_df = fraud_link_distance(
        spark, data_folder(stored_txns=txns, fraud_labels=labels)
    )
    expected = [
        ("a", 0, "a"),
        ("p", 1, "z"),
        ("q", 2, "a"),
        ("r", 1, "a"),
        ("z", 0, "z"),
    ]
    assert collect_rows(result_df) == expected


def test_fraud_distance_has_no_hop_limit(spark, data_folder):
    clients = [f"c{number:02d}" for number in range(42)]
    labels = [(0, to_datetime("2024-02-01"), True)]
    data_dir = data_folder(
        stored_txns=holdings(*make_chain_edges(clients)), fraud_labels=labels
    )
    actual = collect_rows(fraud_link_distance(spark, data_dir))
    assert actual == [(client, hops, "c00") for hops, client in enumerate(clients)]


def reference_page_rank(txns: list[dict]) -> dict[str, float]:
    visits_by_client = defaultdict(list)
    for row in sorted(txns, key=lambda row: (row["date"], row["id"])):
        if None not in (row["client_id"], row["merchant_id"]):
            visits_by_client[row["client_id"]].append(row["merchant_id"])
    transitions = Counter(
        (a, b)
        for visits in visits_by_client.values()
        for a, b in pairwise(visits)
        if a != b
    )
    merchants = {
        merchant for visits in visits_by_client.values() for merchant in visits
    }
    out_weights = {a: sum(transitions[a, b] for b in merchants) for a in merchants}

    def transition_prob(src: str, dst: str) -> float:
        return (
            transitions[src, dst] / out_weights[src]
            if out_weights[src]
            else 1 / len(merchants)
        )

    scores = dict.fromkeys(merchants, 1 / len(merchants))
    for _ in range(20):
        inflow = {
            b: sum(scores[a] * transition_prob(a, b) for a in merchants)
            for b in merchants
        }
        scores = {b: 0.15 / len(merchants) + 0.85 * inflow[b] for b in merchants}
    return scores


def test_flow_rank_matches_reference_page_rank(spark, data_folder, at_both_sizes):
    rng = random.Random(2)
    txns = [
        txn(
            txn_id,
            to_datetime(NOON) + timedelta(hours=rng.randrange(20)),
            client_id=rng.choice(["a", "a", "b", "c", None]),
            merchant_id=rng.choice(["1", "1", "01", "2", "3", "", None]),
        )
        for txn_id in range(80)
    ]
    txns.append(txn(80, client_id="stays home", merchant_id="isolated"))
    txns.append(txn(81, "2025-01-01", client_id="a", merchant_id="dead end"))
    result_df = merchant_flow_rank(spark, data_folder(stored_txns=txns))
    assert_same_rows(result_df.collect(), reference_page_rank(txns).items())


@pytest.mark.parametrize(
    ("tile_items", "large_sizes"),
    [
        (256, [40]),
        (256, [*range(4, 30)] * 2),
        (4, [40, 25]),
        (3, [40, 40, 30, 11, 10, 9, 8, 8, 7, 7, 6, 5]),
    ],
    ids=["no wide member", "high bounds", "few wide members", "many wide members"],
)
@pytest.mark.parametrize("popular_items", [5, 32])
def test_top_overlaps_are_exact_for_any_member_split(
    spark, monkeypatch, tile_items, large_sizes, popular_items
):
    monkeypatch.setattr(overlap, "POPULAR_ITEMS", popular_items)
    rng = random.Random(3)
    items = [f"item {number}" for number in range(40)]
    sizes = large_sizes + [rng.randint(1, 3) for _ in range(30)]
    rows = [
        (member, item)
        for member, n in enumerate(sizes)
        for item in rng.sample(items, n)
    ]
    rows += [(-1, "shares nobody"), rows[0]]
    members = {item: {m for m, other in rows if other == item} for _, item in rows}
    expected = []
    for item, item_members in members.items():
        ranked = sorted(
            (-len(item_members & members[other]), other)
            for other in members
            if other != item
        )
        expected += [
            (
                item,
                rank,
                other,
                -neg_overlap,
                -neg_overlap / len(item_members | members[other]),
            )
            for rank, (neg_overlap, other) in enumerate(ranked[:3], 1)
            if neg_overlap
        ]
    result_df = find_top_overlaps(
        make_df(spark, "member int, item string", rows), 3, tile_items
    )
    assert_same_rows(result_df.collect(), expected)
