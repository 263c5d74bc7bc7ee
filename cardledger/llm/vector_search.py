"""Exact top-k inner product search using a vector-approximation file (VA-file).

Each component is quantised to a one-byte cell, which bounds the vector's score against any query
(Weber, Schek and Blott, "A quantitative analysis and performance study for similarity-search
methods in high-dimensional spaces", 1998). Distance is the negated score, so sorting by ascending
lower bound on distance is equivalent to sorting by descending upper bound on score.

The index is stored in pages and searched in two phases. In the filter phase, each block of queries
scans the cells of each stripe of pages to get a lower bound on each query's kth best score. In the
refine phase, a query probes only the pages that can reach that bound, reading exact vectors by
descending upper bound until its top k is final. The scan compares every query with every row, but
only within a matrix product: each stripe emits just the few pages that hold its best rows.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from cardledger.llm.columns import total
from cardledger.llm.runtime import prepare_python_workers, map_slices, save
from cardledger.operators.keyed import broadcast_if_small, top_n_per_key

CELLS = 256
ROWS_PER_PAGE = 4_096
QUERIES_PER_BLOCK = 65_536
PAGES_PER_STRIPE = 128
# Each task holds one block and one stripe. For long vectors, each is capped at about this size.
TILE_BYTES = 32 << 20

# Batch sizes for matrix multiplication, chosen so that the scores fit in the CPU cache.
_QUERY_BATCH_SIZE = 384
_ROW_BATCH_SIZE = 384
_VISITS_PER_ROW = 1_024
_ROUNDING_TOLERANCE = 1e-9
_PAGE_SCHEMA = "page long, ids array<long>, cells binary, vectors binary"
_BOUNDS_SCHEMA = "row long, page long, ceiling double, floor double"


@dataclass(frozen=True, eq=False)
class QuantizationGrid:
    """Equal-width cells spanning each dimension's minimum to maximum value."""

    least: np.ndarray
    greatest: np.ndarray
    cells: int

    def cells_of(self, vectors: np.ndarray) -> np.ndarray:
        """Quantise each vector component to its cell index."""
        scaled = (vectors - self.least) / np.where(self._width > 0, self._width, 1)
        return scaled.clip(0, self.cells - 1).astype(np.uint8)

    def bounds(
        self, queries: np.ndarray, cells: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper score bounds for each query against each quantised vector."""
        upper_bounds = self.ceilings(queries, cells)
        return upper_bounds - 2 * self._reach(queries), upper_bounds

    def ceilings(self, queries: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Return the upper score bound for each query against each quantised vector."""
        scores = (queries * self._width) @ cells.astype(np.float64).T
        scores += self._first_centre(queries) + self._reach(queries)
        return scores

    def best_bounds(
        self, queries: np.ndarray, pages: Sequence[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on each query's maximum score in each quantised page.

        Sums use single precision, so the bounds are widened by the worst-case rounding error.
        """
        weights = queries * self._width
        scale = abs(weights).sum(axis=1, keepdims=True)
        weights = np.float32(weights / np.where(scale > 0, scale, 1))
        max_products = np.stack(
            [_max_inner_products(weights, np.float32(cells)) for cells in pages], axis=1
        )
        centres = max_products * scale + self._first_centre(queries)
        rounding_error = (
            (len(self.least) + 2) * self.cells * float(np.finfo(np.float32).eps)
        )
        margin = self._reach(queries) + rounding_error * scale
        return centres - margin, centres + margin

    def _first_centre(self, queries: np.ndarray) -> np.ndarray:
        return (queries @ (self.least + self._width / 2))[:, None]

    def _reach(self, queries: np.ndarray) -> np.ndarray:
        tolerance = _ROUNDING_TOLERANCE * np.maximum(
            abs(self.least), abs(self.greatest)
        )
        return (abs(queries) @ (self._width / 2 + tolerance))[:, None]

    @property
    def _width(self) -> np.ndarray:
        return (self.greatest - self.least) / self.cells


@dataclass(frozen=True, eq=False)
class ApproximationFile:
    """A VA-file index.

    ``pages`` stores ``page``, ``ids``, ``cells`` and ``vectors`` as separate columns.
    """

    pages: DataFrame
    page_count: int
    grid: QuantizationGrid
    component_type: str
    row_count: int


def build_approximation_file(
    rows: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    cells: int = CELLS,
    rows_per_page: int = ROWS_PER_PAGE,
) -> ApproximationFile:
    """Build a VA-file index over ``rows`` and save it to the shared directory.

    Integer vectors produce integer scores; all others produce doubles. A row is dropped if its id,
    vector or any component is null, if a component is not finite, or if its squared norm would
    overflow the score type. Shorter vectors are zero-padded.
    """
    if not 1 <= cells <= CELLS:
        raise ValueError(f"a dimension has 1 to {CELLS} cells")
    is_integral = isinstance(rows.schema[vector_col].dataType.elementType, IntegralType)
    kind = "long" if is_integral else "double"
    vectors = save(_filter_valid_vectors(rows, id_col, vector_col, kind), "vectors")
    row_count = vectors.count()
    grid = _fit_grid(vectors, row_count, cells)
    page_count = max(1, math.ceil(row_count / rows_per_page))

    def encode_page(page: pa.Table) -> pa.Table:
        matrix = _vectors_to_matrix(page["vector"].combine_chunks(), grid).astype(
            _choose_storage_dtype(grid, kind)
        )
        encoded = {
            "cells": [grid.cells_of(matrix).tobytes()],
            "vectors": [matrix.tobytes()],
        }
        return pa.table(
            {"page": page["page"][:1], "ids": [page["id"].to_numpy()], **encoded}
        )

    by_page = (
        prepare_python_workers(vectors)
        .withColumn("page", _hash_bucket(page_count))
        .groupBy("page")
    )
    pages = by_page.applyInArrow(encode_page, _PAGE_SCHEMA)
    return ApproximationFile(
        save(pages, "approximations"), page_count, grid, kind, row_count
    )


def search(
    index: ApproximationFile,
    queries: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    skip_own_id: bool = True,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return up to ``k`` top matches per query as ``query_id``, ``rank``, ``id_col`` and ``score``.

    Ties are broken by ascending id. ``skip_own_id`` excludes rows with the same id as the query.
    Queries are validated and padded like indexed rows. Duplicate rows count as separate queries or
    candidates, and other columns are ignored. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = save(
        _filter_valid_vectors(queries, id_col, vector_col, index.component_type),
        "queries",
    )
    query_count = queries.count()

    page_bounds = save(
        _scan_page_bounds(
            index, queries, query_count, queries_per_block, k, skip_own_id
        ),
        "score-bounds",
    )
    lower_bounds = page_bounds.select("row", "floor")
    kth_lower_bound = top_n_per_key(
        lower_bounds, ["row"], [F.desc("floor")], k, "rank"
    ).filter(F.col("rank") == k)
    probes = (
        page_bounds.drop("floor")
        .join(broadcast_if_small(kth_lower_bound, query_count), "row", "left")
        .fillna(-math.inf, ["floor"])
        .filter("ceiling >= floor")
        .join(queries, "row")
    )
    candidates = _search_candidate_pages(index, probes, k, skip_own_id)
    top_k = top_n_per_key(candidates, ["row"], [F.desc("score"), "id"], k, "rank")
    return top_k.select("query_id", "rank", F.col("id").alias(id_col), "score")


def refine_top_k(
    query: np.ndarray,
    upper_bounds: np.ndarray,
    floor: float,
    vectors: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Score the candidates that can reach ``floor`` until the top ``k`` is final.

    Return the indices and exact scores of all rows read, which may be more than ``k``.
    """
    candidates = np.flatnonzero((upper_bounds >= floor) & (upper_bounds > -np.inf))
    candidates = candidates[np.argsort(-upper_bounds[candidates])]
    scores = vectors[candidates[:k]] @ query
    while (num_read := len(scores)) < len(candidates) and upper_bounds[
        candidates[num_read]
    ] >= np.sort(scores)[-k]:
        scores = np.append(scores, vectors[candidates[num_read : 2 * num_read]] @ query)
    return candidates[: len(scores)], scores


def _scan_page_bounds(
    index: ApproximationFile,
    queries: DataFrame,
    query_count: int,
    queries_per_block: int,
    k: int,
    skip_own_id: bool,
) -> DataFrame:
    """Compute bounds (``floor``, ``ceiling``) on the maximum score per query ``row`` and ``page``.

    A page is pruned if ``k`` other pages in its stripe are guaranteed to contain a better match.
    """
    grid = index.grid

    def scan_tile(block: pa.Table, stripe: pa.Table) -> pa.Table:
        lower_bounds = upper_bounds = np.empty((len(block), len(stripe)))
        if lower_bounds.size:
            lower_bounds, upper_bounds = _compute_stripe_bounds(
                block, stripe, grid, skip_own_id
            )
        kth_lower_bound = (
            np.partition(lower_bounds, -k)[:, [-k]] if len(stripe) >= k else -np.inf
        )
        query_idx, page_idx = np.nonzero(
            (upper_bounds >= kth_lower_bound) & (upper_bounds > -np.inf)
        )
        bounds = {
            "ceiling": upper_bounds[query_idx, page_idx],
            "floor": lower_bounds[query_idx, page_idx],
        }
        keys = {
            "row": block["row"].take(query_idx),
            "page": stripe["page"].take(page_idx),
        }
        return pa.table(keys | bounds)

    num_blocks, num_stripes = _plan_tiles(index, query_count, queries_per_block)

    def group_by_tile(rows: DataFrame, block: Column, stripe: Column) -> GroupedData:
        assigned = rows.withColumn("block", block).withColumn("stripe", stripe)
        tile = (
            (F.col("block") * num_stripes + F.col("stripe")).cast("int").alias("tile")
        )
        # A tile's size in bytes is a poor proxy for its compute cost, so use one task per tile.
        tiled = assigned.select(*rows.columns, tile).repartitionById(
            num_blocks * num_stripes, "tile"
        )
        return tiled.groupBy("tile")

    def explode_range(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    query_groups = group_by_tile(
        prepare_python_workers(queries),
        _hash_bucket(num_blocks),
        explode_range(num_stripes),
    )
    page_groups = group_by_tile(
        index.pages.drop("vectors"),
        explode_range(num_blocks),
        F.col("page") % num_stripes,
    )
    return query_groups.cogroup(page_groups).applyInArrow(scan_tile, _BOUNDS_SCHEMA)


def _plan_tiles(
    index: ApproximationFile, query_count: int, queries_per_block: int
) -> tuple[int, int]:
    """Return the smallest block and stripe counts that fit in task memory and use all cores."""
    dimensions = len(index.grid.least)
    query_bytes = 8 * dimensions * query_count
    cell_bytes = dimensions * index.row_count
    num_blocks = math.ceil(
        max(1, query_count / queries_per_block, query_bytes / TILE_BYTES)
    )
    num_stripes = math.ceil(
        max(index.page_count / PAGES_PER_STRIPE, cell_bytes / TILE_BYTES)
    )
    num_cores = index.pages.sparkSession.sparkContext.defaultParallelism
    target_tasks = num_cores * math.ceil(num_blocks * num_stripes / num_cores)
    return num_blocks, min(index.page_count, target_tasks // num_blocks)


def _compute_stripe_bounds(
    block: pa.Table, stripe: pa.Table, grid: QuantizationGrid, skip_own_id: bool
) -> tuple[np.ndarray, np.ndarray]:
    queries = _vectors_to_matrix(block["vector"].combine_chunks(), grid)
    query_ids = block["id"].to_numpy()
    pages = list(stripe.to_struct_array())
    cells = [_decode_page_matrix(page, "cells", np.uint8, grid) for page in pages]
    lower_bounds, upper_bounds = grid.best_bounds(queries, cells)
    for page_idx, page in enumerate(pages if skip_own_id else ()):
        self_matches = np.flatnonzero(
            pc.is_in(block["id"], page["ids"].values).to_numpy()
        )
        for query_slice in _iter_slices(len(self_matches), _QUERY_BATCH_SIZE):
            query_idx = self_matches[query_slice]
            is_other_id = query_ids[query_idx, None] != page["ids"].values.to_numpy()
            lower_bounds[query_idx, page_idx], upper_bounds[query_idx, page_idx] = (
                bound.max(axis=1, where=is_other_id, initial=-np.inf)
                for bound in grid.bounds(queries[query_idx], cells[page_idx])
            )
    return lower_bounds, upper_bounds


def _max_inner_products(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    maxima = np.full(len(weights), -np.inf, weights.dtype)
    for query_slice in _iter_slices(len(weights), _QUERY_BATCH_SIZE):
        for row_slice in _iter_slices(len(rows), _ROW_BATCH_SIZE):
            np.maximum(
                maxima[query_slice],
                (rows[row_slice] @ weights[query_slice].T).max(axis=0),
                out=maxima[query_slice],
            )
    return maxima


def _search_candidate_pages(
    index: ApproximationFile, probes: DataFrame, k: int, skip_own_id: bool
) -> DataFrame:
    """Return the exact top ``k`` matches for each (query, page) pair in ``probes``."""
    grid = index.grid
    storage_dtype = _choose_storage_dtype(index.grid, index.component_type)

    def search_page(
        page: pa.StructScalar, query_batch: pa.StructArray
    ) -> pa.RecordBatch:
        ids = page["ids"].values.to_numpy()
        query_ids = query_batch.field("id").to_numpy()
        queries = _vectors_to_matrix(query_batch.field("vector"), grid)
        vectors = _decode_page_matrix(page, "vectors", storage_dtype, grid)
        upper_bounds = grid.ceilings(
            queries, _decode_page_matrix(page, "cells", np.uint8, grid)
        )
        if skip_own_id:
            upper_bounds[query_ids[:, None] == ids] = -np.inf
        matches = []
        for i, floor in enumerate(query_batch.field("floor").to_pylist()):
            rows, scores = refine_top_k(queries[i], upper_bounds[i], floor, vectors, k)
            top_k = np.lexsort((ids[rows], -scores))[:k]
            matches.append((np.full(len(top_k), i), ids[rows[top_k]], scores[top_k]))
        query_idx, *results = map(np.concatenate, zip(*matches, strict=True))
        query_keys = [query_batch.field(name).take(query_idx) for name in ("row", "id")]
        return pa.record_batch(
            [*query_keys, *results], ["row", "query_id", "id", "score"]
        )

    def search_batch(pages: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for page in pages.to_struct_array():
            page_queries = page["queries"].values
            for query_slice in _iter_slices(len(page_queries), _QUERY_BATCH_SIZE):
                yield search_page(page, page_queries[query_slice])

    row_number = F.row_number().over(Window.partitionBy("page").orderBy("row"))
    batched_probes = probes.withColumn("turn", F.ceil(row_number / _VISITS_PER_ROW))
    queries_by_page = batched_probes.groupBy("page", "turn").agg(
        _collect_queries("row", "id", "vector", "floor")
    )
    schema = f"row long, query_id long, id long, score {index.component_type}"
    return map_slices(
        queries_by_page.join(index.pages, "page"), search_batch, schema, "vectors"
    )


def _iter_slices(count: int, size: int) -> Iterator[slice]:
    return (slice(start, start + size) for start in range(0, count, size))


def _choose_storage_dtype(grid: QuantizationGrid, kind: str) -> np.dtype:
    """Return the narrowest integer dtype that fits all components, or float64 for non-integers."""
    max_abs = np.maximum(abs(grid.least), abs(grid.greatest)).max(initial=0)
    return (
        np.min_scalar_type(-int(max_abs) - 1)
        if kind == "long"
        else np.dtype(np.float64)
    )


def _filter_valid_vectors(
    rows: DataFrame, id_col: str, vector_col: str, kind: str
) -> DataFrame:
    """Drop invalid rows and add a unique ``row`` id.

    An inner product never exceeds the larger squared norm, so limiting the norm prevents overflow.
    """
    squared_norm = total(F.transform("vector", lambda component: F.pow(component, 2)))
    return (
        rows.select(
            F.col(id_col).cast("long"), F.col(vector_col).cast(f"array<{kind}>")
        )
        .toDF("id", "vector")
        .filter(
            F.isnotnull("id") & (squared_norm < (9.2e18 if kind == "long" else 1e300))
        )
        .withColumn("row", F.monotonically_increasing_id())
    )


def _fit_grid(vectors: DataFrame, count: int, cells: int) -> QuantizationGrid:
    padding = F.when(F.count("*") < count, 0)
    dimension_ranges = (
        vectors.select(F.posexplode("vector"))
        .groupBy("pos")
        .agg(F.least(F.min("col"), padding), F.greatest(F.max("col"), padding))
    )
    _, min_values, max_values = (
        np.float64(sorted(dimension_ranges.collect())).reshape(-1, 3).T
    )
    return QuantizationGrid(min_values, max_values, cells)


def _vectors_to_matrix(vectors: pa.ListArray, grid: QuantizationGrid) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded or truncated to the grid's dimensions.

    Truncation is safe because the extra components would only be multiplied by zero.
    """
    lengths = vectors.value_lengths().to_numpy()
    flat = vectors.flatten().to_numpy()
    matrix = np.zeros((len(lengths), max(len(grid.least), lengths.max())), flat.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = flat
    return matrix[:, : len(grid.least)]


def _decode_page_matrix(
    page: pa.StructScalar, column: str, kind: np.dtype, grid: QuantizationGrid
) -> np.ndarray:
    return np.frombuffer(page[column].as_py(), kind).reshape(
        len(page["ids"]), len(grid.least)
    )


def _hash_bucket(count: int) -> Column:
    return F.pmod(F.xxhash64("row"), F.lit(count))


def _collect_queries(*columns: str) -> Column:
    return F.collect_list(F.struct(*columns)).alias("queries")
