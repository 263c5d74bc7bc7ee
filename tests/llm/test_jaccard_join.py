import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from cardledger.llm import jaccard_join, queries
from cardledger.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from cardledger.llm.minhash import Banding, compute_band_hashes, hash_shingles
from tests.llm.support import make_corpus_df, edge_case_rows, prose, read_sample_rows
from tests.support import assert_same_rows, collect_rows


def brute_force_jaccard_join(rows: list[tuple]) -> list[tuple]:
    """Return each row's document ID, cluster ID and degree in the similarity graph."""
    word_lists = [(text or "").lower().split() for _, text in rows]
    shingles = [
        {tuple(w[n : n + 5]) for n in range(max(1, len(w) - 4))} for w in word_lists
    ]
    shingles = [set(map(hash, ngrams)) for ngrams in shingles]
    clusters = [{n} for n in range(len(rows))]
    degrees = [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        if 9 * len(shingles[a] & shingles[b]) >= 4 * (
            len(shingles[a]) + len(shingles[b])
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            for member in (merged := clusters[a] | clusters[b]):
                clusters[member] = merged
    cluster_ids = [
        min({rows[n][0] for n in members} - {None}, default=None)
        for members in clusters
    ]
    return list(zip((doc_id for doc_id, _ in rows), cluster_ids, degrees, strict=True))


@pytest.fixture(scope="module")
def hot_group() -> list[tuple]:
    """Build variants of one text with varying similarity, plus a chain with disjoint endpoints."""
    rng = random.Random(0)
    words = prose(0, 150).split()
    chain = prose(1, 300).split()
    texts = [" ".join(chain[start : start + 94]) for start in range(0, 200, 10)]
    for variant in range(120):
        edits = rng.sample(range(len(words)), variant % 5)
        texts.append(
            " ".join(f"x{variant}" if n in edits else w for n, w in enumerate(words))
        )
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.fixture
def texts_in_tiles(monkeypatch) -> list[int]:
    """Record how many texts each join sends to blockwise verification."""
    counts, original_verify = [], jaccard_join._verify

    def count_and_verify(tiles, similarity):
        counts.append(tiles.count())
        return original_verify(tiles, similarity)

    monkeypatch.setattr(jaccard_join, "_verify", count_and_verify)
    return counts


def test_query_matches_brute_force(spark, samples):
    expected = brute_force_jaccard_join(
        read_sample_rows(samples, "documents", "doc_id", "text")
    )
    assert_same_rows(queries.near_duplicates(spark, str(samples)).collect(), expected)


def test_tiling_skewed_group_does_not_drop_or_duplicate_edges(spark, hot_group):
    result = cluster_near_duplicates(
        make_corpus_df(spark, hot_group), similarity=SimilarityConfig(texts_per_block=8)
    )
    assert_same_rows(result.collect(), brute_force_jaccard_join(hot_group))


def test_dedup_keeps_min_id_per_cluster(spark, hot_group):
    deduped_df = drop_near_duplicates(
        make_corpus_df(spark, hot_group), similarity=SimilarityConfig(texts_per_block=8)
    )
    assert collect_rows(deduped_df, "doc_id") == sorted(
        {(cluster_id,) for _, cluster_id, _ in brute_force_jaccard_join(hot_group)}
    )


def test_variants_of_one_text_skip_blockwise_verification(spark, texts_in_tiles):
    # Each variant has similarity 0.92 to the original, but only 0.84 to most other variants.
    words = prose(0, 124).split()
    variants = [
        " ".join([*words[:n], "edited", *words[n + 1 :]]) for n in range(4, 120)
    ]
    rows = list(enumerate([*variants, " ".join(words)]))
    result = cluster_near_duplicates(
        make_corpus_df(spark, rows), similarity=SimilarityConfig(texts_per_block=8)
    )
    assert_same_rows(result.collect(), brute_force_jaccard_join(rows))
    assert texts_in_tiles == [0]


def test_prunes_candidates_that_only_share_a_passage(
    spark, texts_in_tiles, at_both_sizes
):
    passage = prose(0, 150)
    dissimilar_texts = [f"{passage} {prose(seed, 45)}" for seed in range(1, 301)]
    near_duplicates = [f"{text} and more" for text in dissimilar_texts[:20]]
    short_suffix_texts = [
        f"{passage} {prose(400 + length, length)}" for length in range(0, 40, 5)
    ]
    rows = list(enumerate(dissimilar_texts + near_duplicates + short_suffix_texts))
    result = cluster_near_duplicates(
        make_corpus_df(spark, rows), similarity=SimilarityConfig(texts_per_block=8)
    )
    assert_same_rows(result.collect(), brute_force_jaccard_join(rows))
    assert texts_in_tiles[0] < len(rows) / 4


def test_handles_edge_case_rows(spark):
    rows = [
        *edge_case_rows(),
        (10, "Two  WORDS"),
        (11, "two\nwords "),
        (12, f"{prose(9, 60_000)} end"),
    ]
    docs = make_corpus_df(spark, rows)
    assert_same_rows(
        cluster_near_duplicates(docs).collect(), brute_force_jaccard_join(rows)
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert [doc_id for (doc_id,) in collect_rows(deduped_df, "doc_id")] == [
        None,
        -8,
        1,
        4,
        5,
        5,
        9,
        10,
    ]


def test_chooses_most_selective_banding_for_target_recall():
    banding = Banding.for_recall(0.8, 0.9999)
    assert banding == Banding(bands=31, rows=6)
    assert Banding(30, 6).recall_at(0.8) < 0.9999 <= banding.recall_at(0.8)


def test_band_collision_rate_matches_theory():
    texts = [prose(seed, 104).split() for seed in range(400)]
    # Each text in a pair has 90 n-grams, 80 of which are shared.
    pairs = pa.array(
        [" ".join(words[start : start + 94]) for words in texts for start in (0, 10)]
    )
    bands = compute_band_hashes(*hash_shingles(pairs, 5), Banding(31, 6))
    assert np.mean(bands[::2] == bands[1::2]) == pytest.approx(0.8**6, abs=0.015)
    assert (bands[::2] == bands[1::2]).any(axis=1).all()


def test_handles_empty_input(spark):
    assert cluster_near_duplicates(make_corpus_df(spark, [])).isEmpty()
