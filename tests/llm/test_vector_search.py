import math

import numpy as np
import pytest

from cardledger.llm import queries, queries_sql, vector_search
from cardledger.llm.vector_search import (
    QuantizationGrid,
    build_approximation_file,
    refine_top_k,
    search,
)
from tests.llm.support import query_duckdb_rows
from tests.support import assert_same_rows, make_df, collect_rows


def brute_force_knn(rows: list[tuple], query_rows: list[tuple], k: int) -> list[tuple]:
    neighbors = []
    for query_id, query in query_rows:
        scores = [
            (-np.dot(query, vector).item(), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        neighbors += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return neighbors


def test_nearest_vectors_query_matches_sql(spark, samples):
    expected = query_duckdb_rows(samples, "embeddings", queries_sql.NEAREST_VECTORS)
    assert_same_rows(queries.nearest_vectors(spark, str(samples)).collect(), expected)


@pytest.mark.parametrize(
    ("kind", "unit", "cells"), [("bigint", 1, 4), ("double", 0.25, 256)]
)
def test_multi_page_search_handles_ties_and_duplicate_vectors(spark, kind, unit, cells):
    vectors = np.random.default_rng(0).integers(-9, 10, (600, 6)) * unit
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    vectors_df = make_df(spark, f"vec_id bigint, embedding array<{kind}>", rows)
    index = build_approximation_file(vectors_df, cells=cells, rows_per_page=50)
    result_df = search(
        index, vectors_df.filter("vec_id % 20 = 0"), 5, queries_per_block=8
    )
    assert_same_rows(result_df.collect(), brute_force_knn(rows, rows[::20], 5))


def test_refinement_reads_few_exact_vectors():
    vectors = np.random.default_rng(1).standard_normal((5_000, 32))
    grid = QuantizationGrid(vectors.min(axis=0), vectors.max(axis=0), 256)
    query = vectors[:1]
    (lower_bounds,), (upper_bounds,) = grid.bounds(query, grid.cells_of(vectors))
    scores = vectors @ query[0]
    assert (lower_bounds <= scores).all() and (scores <= upper_bounds).all()
    read_indices, _ = refine_top_k(query[0], upper_bounds, -math.inf, vectors, 5)
    assert set(np.argsort(-scores)[:5]) <= set(read_indices) and len(read_indices) <= 20


def test_scan_prunes_most_pages_per_query(spark, monkeypatch):
    saved_dfs, original_save = {}, vector_search.save
    monkeypatch.setattr(
        vector_search,
        "save",
        lambda df, purpose: saved_dfs.setdefault(purpose, original_save(df, purpose)),
    )
    rows = list(
        enumerate(np.random.default_rng(2).integers(-200, 200, (2_000, 8)).tolist())
    )
    vectors_df = make_df(spark, "vec_id bigint, embedding array<bigint>", rows)
    index = build_approximation_file(vectors_df, rows_per_page=10)
    query_rows = rows[::100]
    result_df = search(index, vectors_df.filter("vec_id % 100 = 0"), 5)
    assert_same_rows(result_df.collect(), brute_force_knn(rows, query_rows, 5))
    assert saved_dfs["score-bounds"].count() < len(query_rows) * index.page_count / 4


@pytest.mark.parametrize("unit", [1e-100, 1.0, 1e100])
def test_page_bounds_hold_for_vectors_on_cell_boundaries(unit):
    rng = np.random.default_rng(3)
    vectors = rng.choice([-unit, unit], (1_200, 48)) * rng.lognormal(0, 3, 48)
    grid = QuantizationGrid(vectors.min(axis=0), vectors.max(axis=0), 256)
    pages = np.split(vectors, 2)
    lower_bounds, upper_bounds = grid.best_bounds(
        vectors, [grid.cells_of(page) for page in pages]
    )
    max_scores = np.stack([(vectors @ page.T).max(axis=1) for page in pages], axis=1)
    assert (lower_bounds <= max_scores).all() and (max_scores <= upper_bounds).all()


@pytest.mark.parametrize("largest", [128, 2**31])
def test_components_just_above_integer_type_limits_do_not_overflow(spark, largest):
    rows = [(0, [largest, 1]), (1, [-largest, 2]), (2, [largest - 1, 3])]
    vectors_df = make_df(spark, "vec_id bigint, embedding array<bigint>", rows)
    assert_same_rows(
        search(build_approximation_file(vectors_df), vectors_df, 2).collect(),
        brute_force_knn(rows, rows, 2),
    )


def test_handles_edge_case_and_invalid_vectors(spark, tmp_path):
    valid_rows = [(0, [1.0, 0.5]), (0, [1.0, 0.5]), (1, [-0.001]), (2, []), (2, [])]
    invalid_vectors = [
        None,
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [-math.inf],
        [3e38, 0.0],
    ]
    rows = [
        *valid_rows,
        (None, [1.0, 1.0]),
        *((50 * n, v) for n, v in enumerate(invalid_vectors, 1)),
    ]
    vectors_df = make_df(spark, "vec_id bigint, embedding array<float>", rows)
    vectors_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    expected = [(0, 1, 2, 0), (0, 2, 2, 0), (0, 3, 1, -256)]
    assert_same_rows(
        queries.nearest_vectors(spark, str(tmp_path)).collect(), expected * 2
    )


def test_supports_custom_column_names_and_self_matches(spark):
    vectors_df = make_df(
        spark, "row int, id array<int>, vector string", [(1, [3], "x"), (2, [2], "y")]
    )
    result_df = search(
        build_approximation_file(vectors_df, "row", "id"),
        vectors_df,
        1,
        "row",
        "id",
        skip_own_id=False,
    )
    assert collect_rows(result_df, "query_id", "row", "score") == [(1, 1, 9), (2, 1, 6)]


def test_handles_empty_inputs(spark):
    vectors_df = make_df(spark, "vec_id bigint, embedding array<float>", [(1, [1.0])])
    assert search(
        build_approximation_file(vectors_df.limit(0)), vectors_df, 5
    ).isEmpty()
    assert search(
        build_approximation_file(vectors_df), vectors_df.limit(0), 5
    ).isEmpty()
    assert search(build_approximation_file(vectors_df), vectors_df, 5).isEmpty()
