"""Tests for the bitmap-backed IdSet, using Python sets as the reference."""

import random

from cardledger.operators.admission import compute_id_footprint
from cardledger.operators.id_set import IdSet
from cardledger.sources.table import TransactionTable, read_id_index
from tests.support import make_df, collect_ids, get_physical_plan, txn

BOUNDARY_IDS = [-(2**63), -(2**63) + 63, -65, -64, -1, 0, 63, 64, 2**63 - 64, 2**63 - 1]


def make_ids_df(spark, ids):
    return make_df(spark, "id bigint", [(txn_id,) for txn_id in ids])


def test_bitmap_round_trip_preserves_distinct_non_null_ids(spark):
    id_set = IdSet.of(make_ids_df(spark, [*BOUNDARY_IDS, *BOUNDARY_IDS, None]))
    assert collect_ids(id_set.ids()) == BOUNDARY_IDS
    assert id_set.size() == id_set.union(id_set).size() == len(BOUNDARY_IDS)
    assert IdSet.of(make_ids_df(spark, [None])).size() == 0


def test_among_returns_intersection_with_batch_ids(spark, at_both_sizes):
    rng = random.Random(3)
    first, second, batch = (
        [rng.randrange(-300, 300) for _ in range(150)] for _ in range(3)
    )
    first = first + BOUNDARY_IDS[::3]
    batch = batch + BOUNDARY_IDS
    known_ids = IdSet.of(make_ids_df(spark, first)).union(
        IdSet.of(make_ids_df(spark, second))
    )
    batch_df = make_ids_df(spark, [*batch, None])
    assert set(
        collect_ids(known_ids.among(batch_df, compute_id_footprint(batch_df)))
    ) == {*first, *second} & set(batch)


def test_index_packs_64_ids_per_row_and_uses_predicate_pushdown(spark, tmp_path):
    history_df = make_df(spark, "stored_txns", map(txn, range(640)))
    index = read_id_index(
        TransactionTable.create(spark, str(tmp_path), history_df).snapshot()
    )
    assert index.words.count() == 10

    batch_df = make_ids_df(spark, [127])
    matched_df = index.among(batch_df, compute_id_footprint(batch_df))
    assert (
        "GreaterThanOrEqual(base,64), LessThanOrEqual(base,190)"
        in get_physical_plan(matched_df)
    )
    assert collect_ids(matched_df) == [127]
