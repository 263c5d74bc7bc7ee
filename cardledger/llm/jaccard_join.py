"""Near-duplicate detection by Jaccard similarity of word n-grams, using MinHash LSH.

Identical texts collapse into one *node*. Nodes are shuffled by band hash, and those that share a
bucket are candidates. Edges are then verified on the full n-gram sets, without materialising pairs:

1. Each candidate is compared with its *pivot*, the most representative node in any of its buckets.
   By the triangle inequality, all nodes within half the maximum Jaccard distance of a pivot, its
   *core*, are similar to each other, so a core of any size is processed in linear time.
2. Oversized buckets of dissimilar nodes, such as those caused by shared boilerplate, are split by
   prefix filtering on the rarest n-grams. This never separates two similar nodes. Pivots are then
   reselected for the affected nodes.
3. Each pivot's core and non-core nodes form two *cells*, which are partitioned into blocks of
   bounded size. Blocks that share a bucket are paired into a *tile*, whose task returns only edge
   counts and a spanning forest.

The clusters are the connected components of the similarity graph.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardledger.llm.columns import text_sha256, valid_text
from cardledger.llm.minhash import (
    Banding,
    compute_band_hashes,
    compute_overlap_matrices,
    hash_shingles,
)
from cardledger.llm.runtime import add_columns, map_slices, save
from cardledger.operators.graph import connected_components
from cardledger.operators.keyed import broadcast_if_small, first_per_key, null_safe_join
from cardledger.session import parallelism

_BLOCK_BYTES = 2 << 20


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts whose ``n``-gram Jaccard similarity is at least ``threshold``.

    ``recall`` is the probability of finding a pair exactly at the threshold; it is higher for more
    similar pairs. ``texts_per_block`` bounds the work per task.
    """

    n: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    texts_per_block: int = 256

    @property
    def exact_threshold(self) -> Fraction:
        """The threshold as an exact fraction, free of floating-point error."""
        return Fraction(self.threshold).limit_denominator(10_000)


def cluster_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Return each row's id, the minimum id in its cluster as ``class_id``, and ``n_links``.

    ``n_links`` counts the other rows similar to it, including exact copies and duplicate rows.
    Case and whitespace are normalised, and a text of fewer than ``n`` words is a single n-gram,
    so null, empty and blank texts form one cluster. ``class_id`` is null only if every id in the
    cluster is null. Other columns are ignored, and empty input returns no rows.
    """
    rows, nodes = _compute_lsh_buckets(docs, id_col, text_col, similarity)
    core_threshold = (1 + similarity.exact_threshold) / 2
    edges = _build_similarity_edges(
        _prepare_texts(docs, id_col, text_col), nodes, similarity, core_threshold
    )
    link_counts = edges.groupBy("node").agg(F.sum("linked_rows").alias("linked_rows"))
    members = save(
        _find_components(edges).join(nodes.select("node", "id"), "node"),
        "class-members",
    )
    cluster_ids = members.groupBy("component").agg(F.min("id").alias("class_id"))
    clusters = null_safe_join(members.drop("id"), cluster_ids, ["component"]).join(
        link_counts, "node", "left"
    )
    clusters_by_digest = nodes.join(clusters, "node", "left").select(
        "digest",
        F.coalesce("class_id", "id").alias("class_id"),
        (F.zeroifnull("linked_rows") + F.col("copies") - 1).alias("n_links"),
    )
    result = null_safe_join(rows, clusters_by_digest, ["digest"])
    return result.select(F.col("id").alias(id_col), "class_id", "n_links")


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Keep the lowest-id row of each ``cluster_near_duplicates`` cluster, with all its columns.

    Link counts are not needed here, so a core includes every node that is similar to its pivot.
    """
    _, nodes = _compute_lsh_buckets(docs, id_col, text_col, similarity)
    edges = _build_similarity_edges(
        _prepare_texts(docs, id_col, text_col),
        nodes,
        similarity,
        similarity.exact_threshold,
    )
    duplicates = (
        nodes.join(_find_components(edges), "node", "left")
        .filter("component IS NOT NULL OR copies > 1")
        .select("digest", F.coalesce("component", "node").alias("class"))
    )
    rows = docs.select(id_col, text_sha256(text_col), F.struct("*")).toDF(
        "id", "digest", "row"
    )
    clustered = rows.join(
        _broadcast_if_small(save(duplicates, "contested-texts")), "digest", "left"
    )
    order = [F.asc_nulls_last("id"), "digest"]
    representatives = first_per_key(
        clustered.filter("class IS NOT NULL"), ["class"], order
    )
    return clustered.filter("class IS NULL").union(representatives).select("row.*")


def _prepare_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(id_col, text_sha256(text_col), valid_text(text_col)).toDF(
        "id", "digest", "text"
    )


def _compute_lsh_buckets(
    docs: DataFrame, id_col: str, text_col: str, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``digest``, and one ``node`` per digest with ``copies`` and ``buckets``."""
    banding = Banding.for_recall(similarity.threshold, similarity.recall)

    def compute_buckets(texts: pa.Array) -> list[pa.Array]:
        bands = compute_band_hashes(
            *hash_shingles(texts, similarity.n), banding
        ).ravel()
        return [
            pa.ListArray.from_arrays(range(0, len(bands) + 1, banding.bands), bands)
        ]

    keep_cols = [F.col(id_col).alias("id"), text_sha256(text_col).alias("digest")]
    rows = add_columns(
        docs,
        valid_text(text_col),
        compute_buckets,
        "buckets array<long>",
        keep_cols,
        1 << 20,
    )
    rows = save(rows, "sketches")
    nodes = rows.groupBy("digest").agg(
        F.min("id").alias("id"),
        F.count("*").alias("copies"),
        F.first("buckets").alias("buckets"),
    )
    nodes = save(nodes.withColumn("node", F.monotonically_increasing_id()), "nodes")
    return rows.drop("buckets"), nodes


def _build_similarity_edges(
    texts: DataFrame,
    nodes: DataFrame,
    similarity: SimilarityConfig,
    core_threshold: Fraction,
) -> DataFrame:
    """Return ``(node, other, linked_rows)``: edges spanning each cluster, with partial counts."""
    candidates = _drop_singleton_buckets(
        nodes.select("node", F.explode("buckets").alias("bucket"))
    )
    pivot_scores = candidates.groupBy("node").agg(F.sum("size").alias("company"))
    candidate_nodes = _broadcast_if_small(
        save(nodes.drop("buckets").join(pivot_scores, "node"), "candidate-nodes")
    )
    texts = first_per_key(
        null_safe_join(texts, candidate_nodes, ["digest", "id"]), ["node"], ["id"]
    )
    texts = save(texts.drop("digest", "id"), "candidate-texts")

    cells = _cells(
        texts, _select_pivots(candidates, texts), similarity.n, core_threshold
    )
    oversized = _find_oversized_buckets(candidates, cells, similarity.texts_per_block)
    if not oversized.isEmpty():
        affected_nodes = _broadcast_if_small(
            save(oversized.select("node").distinct(), "crowd")
        )
        prefix_keys = _build_prefix_filter_keys(
            texts.join(affected_nodes, "node"), similarity
        )
        sub_buckets = oversized.join(prefix_keys, "node").withColumn(
            "bucket", F.xxhash64("bucket", "mark")
        )
        candidates = candidates.join(oversized, ["node", "bucket"], "left_anti")
        candidates = candidates.unionByName(
            _drop_singleton_buckets(sub_buckets.select("node", "bucket"))
        )
        pivots = _select_pivots(candidates, texts).join(affected_nodes, "node")
        unchanged_cells = cells.join(affected_nodes, "node", "left_anti")
        cells = unchanged_cells.unionByName(
            _cells(texts, pivots, similarity.n, core_threshold)
        )
    blocks = _assign_blocks(cells, similarity)

    other_core_rows = (F.col("cell_rows") - F.col("copies")).alias("linked_rows")
    core_edges = blocks.filter("cell.is_core").select(
        "node", "cell.pivot", other_core_rows
    )
    tile_edges = _verify(
        _assign_tiles(candidates, blocks).join(texts.drop("company"), "node"),
        similarity,
    )
    return save(tile_edges.union(core_edges), "links")


def _broadcast_if_small(saved_df: DataFrame) -> DataFrame:
    """Broadcast a narrow, materialised DataFrame if its row count is small enough."""
    return broadcast_if_small(saved_df, saved_df.count())


def _drop_singleton_buckets(members: DataFrame) -> DataFrame:
    """Keep the ``(node, bucket)`` rows of buckets with multiple nodes, and add bucket ``size``."""
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size"))
    return save(
        null_safe_join(members, sizes.filter("size > 1"), ["bucket"]), "candidates"
    )


def _select_pivots(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Select each node's ``pivot``: the highest-scoring node in any of its buckets.

    The score, ``company``, is the total size of a node's buckets. Each edit moves a copy out of
    some of its group's large buckets, so the original, or the closest text to it, scores highest.
    """
    scored = candidates.join(texts.select("node", "company"), "node")
    best_per_bucket = scored.groupBy("bucket").agg(
        F.max(F.struct("company", "node")).alias("head")
    )
    pivot_candidates = null_safe_join(candidates, best_per_bucket, ["bucket"])
    return pivot_candidates.groupBy("node").agg(F.max("head")["node"].alias("pivot"))


def _cells(
    texts: DataFrame, pivots: DataFrame, n: int, core_threshold: Fraction
) -> DataFrame:
    """Assign each node in ``pivots`` a ``cell``: its pivot and whether it is in the pivot's core.

    The join key is salted to spread a pivot's nodes across tasks, and the pivot's text is
    replicated for each salt value.
    """

    def compare_to_pivot(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        is_core = []
        node_sets, pivot_sets = (
            _iter_ngram_sets(batch[name], n) for name in ("text", "pivot_text")
        )
        for node_set, pivot_set in zip(node_sets, pivot_sets, strict=True):
            overlap = len(np.intersect1d(node_set, pivot_set, assume_unique=True))
            is_core.append(
                overlap >= core_threshold * (len(node_set) + len(pivot_set) - overlap)
            )
        yield batch.drop_columns(["text", "pivot_text"]).append_column(
            "is_core", pa.array(is_core)
        )

    salt = F.pmod(F.xxhash64("node"), F.lit(parallelism(texts.sparkSession)))
    pivots = save(pivots.withColumn("salt", salt), "pivots")
    row_count = pivots.count()
    node_texts = texts.join(broadcast_if_small(pivots, row_count), "node")
    salts = broadcast_if_small(pivots.select("pivot", "salt").distinct(), row_count)
    pivot_texts = (
        texts.select("node", "text").toDF("pivot", "pivot_text").join(salts, "pivot")
    )
    pairs = node_texts.join(pivot_texts.hint("merge"), ["pivot", "salt"]).select(
        "node",
        "pivot",
        "copies",
        F.octet_length("text").alias("bytes"),
        "text",
        "pivot_text",
    )
    schema = "node long, pivot long, copies long, bytes int, is_core boolean"
    compared = map_slices(pairs, compare_to_pivot, schema, slice_bytes=1 << 20)
    cell = F.struct("pivot", "is_core").alias("cell")
    return save(compared.select("node", "copies", "bytes", cell), "cells")


def _find_oversized_buckets(
    candidates: DataFrame, cells: DataFrame, limit: int
) -> DataFrame:
    """Return ``(node, bucket)`` rows of buckets over ``limit`` nodes, counting each core as one."""
    large_buckets = candidates.filter(F.col("size") > limit).select("node", "bucket")
    effective_size = F.count_distinct(F.expr("IF(cell.is_core, cell.pivot, node)"))
    sizes = (
        large_buckets.join(cells, "node")
        .groupBy("bucket")
        .agg(effective_size.alias("unlike"))
    )
    oversized = sizes.filter(F.col("unlike") > limit)
    return save(
        null_safe_join(large_buckets, oversized, ["bucket"], "left_semi"),
        "crowded-buckets",
    )


def _build_prefix_filter_keys(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return prefix filter keys as ``(node, mark)`` rows; any two similar texts share a key.

    Similar texts share at least a ``threshold`` fraction of each text's n-grams. With a text's
    n-grams ranked by descending document frequency, the rarest shared one therefore has a rank of
    at least ``threshold * size`` (Chaudhuri, Ganti and Kaushik, "A primitive operator for
    similarity joins in data cleaning", 2006). The n-grams from that rank onwards are the text's
    keys, each identified by the minimum node that contains it.
    """

    def explode_ngrams(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ngram_sets = list(_iter_ngram_sets(batch["text"], similarity.n))
        sizes = np.int64([len(ngrams) for ngrams in ngram_sets])
        columns = [
            np.repeat(values, sizes) for values in (batch["node"].to_numpy(), sizes)
        ]
        ngrams = np.concatenate(ngram_sets).view(np.int64)
        yield pa.record_batch([*columns, ngrams], ["node", "size", "gram"])

    schema = "node long, size long, gram long"
    threshold = similarity.exact_threshold
    ngrams = map_slices(
        texts.select("node", "text"), explode_ngrams, schema, slice_bytes=1 << 20
    )
    doc_freqs = ngrams.groupBy("gram").agg(
        F.count("*").alias("holders"), F.min("node").alias("mark")
    )
    shared = _broadcast_if_small(save(doc_freqs.filter("holders > 1"), "shared-grams"))
    rank = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("holders"), "gram")
    )
    ranked = null_safe_join(ngrams, shared, ["gram"]).withColumn(
        "rank", rank.cast("long")
    )
    is_rare = (
        F.col("rank") * threshold.denominator >= F.col("size") * threshold.numerator
    )
    return save(ranked.filter(is_rare).select("node", "mark").distinct(), "marks")


def _assign_blocks(cells: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Hash-partition each cell into blocks, adding ``part``, ``parts`` and ``cell_rows``."""
    block_fraction = F.greatest(
        F.col("bytes") / _BLOCK_BYTES, F.lit(1 / similarity.texts_per_block)
    )
    sizes = cells.groupBy("cell").agg(
        F.ceil(F.sum(block_fraction)).alias("parts"), F.sum("copies").alias("cell_rows")
    )
    part = F.pmod(F.xxhash64("node"), "parts")
    return save(
        null_safe_join(cells, sizes, ["cell"]).withColumn("part", part), "blocks"
    )


def _assign_tiles(candidates: DataFrame, blocks: DataFrame) -> DataFrame:
    """Assign each ``node`` to one ``tile`` per block of every cell it shares a bucket with.

    Two nodes are compared only in the tile of their two blocks, so no edge is counted twice.
    """
    members = save(
        candidates.join(blocks, "node").drop("size", "copies", "bytes"), "members"
    )
    cells = members.select("bucket", "cell", "parts").distinct()
    node_block_pairs = (
        null_safe_join(
            members, cells.toDF("bucket", "other_cell", "other_parts"), ["bucket"]
        )
        .filter("NOT (cell.is_core AND cell = other_cell)")
        .select("node", "cell", "part", "other_cell", "other_parts")
        .distinct()
        .withColumn(
            "other_part", F.explode(F.sequence(F.lit(0), F.col("other_parts") - 1))
        )
    )
    block = F.struct("cell", "part")
    other_block = F.struct(
        F.col("other_cell").alias("cell"), F.col("other_part").alias("part")
    )
    side = (
        F.when(block < other_block, -1)
        .when(block > other_block, 1)
        .otherwise(0)
        .alias("side")
    )
    return node_block_pairs.select(
        "node", F.sort_array(F.array(block, other_block)).alias("tile"), side
    )


def _verify(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Check exact Jaccard similarity between each tile's two blocks, or within its only block."""
    threshold = similarity.exact_threshold

    def verify_tile(tile: pa.Table) -> pa.Table:
        nodes, copies, side = (
            tile[name].to_numpy() for name in ("node", "copies", "side")
        )
        intersection, union = compute_overlap_matrices(
            *hash_shingles(tile["text"].combine_chunks(), similarity.n)
        )
        adjacency = intersection * threshold.denominator >= union * threshold.numerator
        adjacency &= side[:, None] == -side
        np.fill_diagonal(adjacency, False)
        edges = {
            "node": nodes,
            "other": nodes[_find_component_roots(adjacency)],
            "linked_rows": adjacency @ copies,
        }
        return pa.table(edges).filter(adjacency.any(axis=1))

    return tiles.groupBy("tile").applyInArrow(
        verify_tile, "node long, other long, linked_rows long"
    )


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the minimum index in each row's connected component of an adjacency matrix."""
    roots = np.arange(len(adjacency))
    prev_roots = None
    while not np.array_equal(roots, prev_roots):
        min_roots = np.where(adjacency, roots, roots[:, None]).min(axis=1)
        roots, prev_roots = min_roots[min_roots], roots
    return roots


def _iter_ngram_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct n-gram hashes of each text."""
    hashes, offsets = hash_shingles(texts, n)
    for text_hashes in map(np.sort, np.split(hashes, offsets[1:-1])):
        yield text_hashes[np.append(True, text_hashes[1:] != text_hashes[:-1])]


def _find_components(edges: DataFrame) -> DataFrame:
    return connected_components(edges.select("node", "other").toDF("a", "b"))
