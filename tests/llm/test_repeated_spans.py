import hashlib
import random
import re
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cardledger.llm import queries
from cardledger.llm.repeated_spans import remove_repeated_spans
from cardledger.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from tests.llm.support import make_corpus_df, edge_case_rows, prose, read_sample_rows
from tests.support import assert_same_rows


def brute_force_span_dedup(rows: list[tuple], window: int) -> list[tuple]:
    """Return the expected document ID, retained bytes and removed spans for each row."""
    seen, results = set(), {}
    for row in sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0)):
        data = (row[1] or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removal_mask[start : start + window] = b"x" * window
            seen.add(data[start : start + window])
        kept_bytes = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        results[row] = (
            row[0],
            kept_bytes,
            [match.span() for match in re.finditer(b"x+", removal_mask)],
        )
    return [results[row] for row in rows]


def assert_matches_brute_force(
    spark, rows: list[tuple], window: int, **options: int
) -> None:
    result = remove_repeated_spans(
        make_corpus_df(spark, rows), window, **options
    ).collect()
    actual = [
        (row.doc_id, row.kept_bytes, list(map(tuple, row.removed_spans)))
        for row in result
    ]
    assert_same_rows(actual, brute_force_span_dedup(rows, window))
    assert {row.anchor for row in result} == {"own anchor"}


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 3), max_size=40), st.integers(1, 5))
def test_suffix_array_and_lcp_match_brute_force(symbols, repeats):
    text = [*symbols * repeats, 0]
    suffix_array = sorted(range(len(text)), key=lambda start: text[start:])
    assert build_suffix_array(np.array(text)).tolist() == suffix_array
    expected_lcp = [
        len(commonprefix([text[suffix_array[n - 1] :], text[start:]]))
        for n, start in enumerate(suffix_array)
    ]
    permuted_lcp = compute_permuted_lcp(np.array(text), np.array(suffix_array))
    assert permuted_lcp[suffix_array].tolist() == [0, *expected_lcp[1:]]


def test_repeated_passages_query_matches_brute_force(spark, samples):
    rows = read_sample_rows(samples, "documents", "doc_id", "text")
    expected = []
    for (_, text), (doc_id, kept_bytes, spans) in zip(
        rows, brute_force_span_dedup(rows, 100), strict=True
    ):
        size = len(text.encode())
        digest = hashlib.sha256(kept_bytes).hexdigest()
        expected.append((doc_id, size, size - len(kept_bytes), len(spans), digest))
    assert_same_rows(queries.repeated_passages(spark, str(samples)).collect(), expected)


def test_handles_edge_case_rows_and_window_boundaries(spark):
    passage = prose(20, 60).encode("ascii", "replace").decode()
    texts = [
        passage,
        f"<{passage[:99]}>",
        f"<{passage[:100]}>",
        passage[:60],
        passage[60:120],
    ]
    texts += [
        "a" * 100,
        "b" * 101,
        "xyz" * 70_000,
        f"{prose(21, 30)} | {prose(21, 30)}",
    ]
    assert_matches_brute_force(spark, [*edge_case_rows(), *enumerate(texts, 10)], 100)


@pytest.mark.parametrize("window", [1, 7, 24])
def test_splitting_skewed_anchors_preserves_result(spark, window):
    rng = random.Random(window)
    fragments = [
        "a",
        "b",
        "é",
        "ab",
        "the same old phrase",
        "another well worn line of text",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randint(0, 30)))) for n in range(120)
    ]
    assert_matches_brute_force(spark, rows[::-1], window, segments_per_anchor=4)


def test_deduplicates_corpus_of_identical_documents(spark):
    assert_matches_brute_force(spark, [(n, prose(0, 50)) for n in range(200)], 100)


@pytest.mark.parametrize("shared_id", [None, 7])
def test_texts_with_same_id_stay_distinct_on_hash_collision(spark, shared_id):
    passage = prose(0, 30)
    id_string = F.col("id").cast("string")
    text_col = F.concat_ws(
        " ", F.left(F.sha2(id_string, 256), F.col("id") % 50 + 10), F.lit(passage)
    )
    texts_by_hash_df = (
        spark.range(300_000)
        .groupBy(F.hash(text_col))
        .agg(F.collect_set(text_col).alias("texts"))
    )
    colliding_rows = (
        texts_by_hash_df.filter(F.size("texts") > 1)
        .select(F.explode("texts"))
        .collect()
    )
    assert colliding_rows
    rows = [(1, f" {passage}"), *((shared_id, text) for (text,) in colliding_rows)]
    result = remove_repeated_spans(make_corpus_df(spark, rows)).collect()
    # The order of texts sharing an ID is unspecified, but the total bytes removed is the same.
    expected = sum(
        len(kept_bytes) for _, kept_bytes, _ in brute_force_span_dedup(rows, 100)
    )
    assert sum(len(row.kept_bytes) for row in result) == expected


def test_handles_empty_input(spark):
    assert remove_repeated_spans(make_corpus_df(spark, [])).isEmpty()
