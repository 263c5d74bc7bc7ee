"""Tests for secret detection and redaction. All keys and passwords are synthetic."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from cardledger.llm import queries, randomness
from cardledger.llm.columns import prefix_sums
from cardledger.llm.secret_scan import find_secrets, redact_secrets, compute_fdr_cutoffs
from tests.llm.support import make_corpus_df, edge_case_rows, read_sample_rows
from tests.support import (
    assert_same_rows,
    evaluate,
    make_df,
    get_physical_plan,
    collect_rows,
)

PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 24),
}
STRUCTURED_NON_SECRETS = [
    "internationalisations",
    "DONAUDAMPFSCHIFFFAHRTSGESELLSCHAFT",
    "AbstractSingletonProxyFactoryBean",
    "usr/local/share/applications/editor",
    "maximum_number_of_open_connections",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    "Xy7Xy7Xy7Xy7Xy7Xy7Xy7Xy7Xy7",
    "------------------------------",
]


def find_pattern_spans(text: str | None) -> list[tuple]:
    matches = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, is_valid)) in enumerate(PATTERNS.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def random_keys(alphabet: str, count: int, length: int) -> list[str]:
    rng = random.Random(alphabet)
    return ["".join(rng.choices(alphabet, k=length)) for _ in range(count)]


def test_secret_findings_query_matches_brute_force_without_udfs_or_shuffle(
    spark, samples
):
    def summarize_findings(doc_id: int, text: str) -> tuple:
        spans = find_pattern_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in PATTERNS)
        return doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()

    result_df = queries.secret_findings(spark, str(samples))
    expected = [
        summarize_findings(*row)
        for row in read_sample_rows(samples, "documents", "doc_id", "text")
    ]
    assert_same_rows(result_df.drop("spans").collect(), expected)
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result_df))


def test_pattern_spans_match_brute_force_on_edge_cases(spark):
    fragments = [
        "token",
        "API_KEY",
        "Passwd",
        "ſecret",
        " ",
        "=",
        ":",
        '"',
        "AKIA",
        "😀",
        "\n",
        "é",
    ]
    fragments += ["abc", "ABCD1234", "0123456789ab", "x-y.z"]
    rng = random.Random(1)
    rows = edge_case_rows() + [
        (100 + n, "".join(rng.choices(fragments, k=200))) for n in range(150)
    ]
    actual = [
        (doc_id, repr([span[:3] for span in spans if span.kind != "random"]))
        for doc_id, spans in find_secrets(make_corpus_df(spark, rows)).collect()
    ]
    assert_same_rows(
        actual, [(doc_id, repr(find_pattern_spans(text))) for doc_id, text in rows]
    )


def test_flags_random_keys_but_not_structured_tokens(spark):
    keys = [
        key
        for _, alphabet, _ in randomness.ENCODINGS
        for key in random_keys(alphabet, 25, 40)
    ]
    docs_df = make_corpus_df(
        spark,
        enumerate(
            f"see {token}, please" for token in STRUCTURED_NON_SECRETS * 20 + keys
        ),
    )
    flagged_rows = (
        find_secrets(docs_df).filter(F.array_contains("spans.kind", "random")).collect()
    )
    assert min(row.doc_id for row in flagged_rows) >= 20 * len(STRUCTURED_NON_SECRETS)
    assert len(flagged_rows) >= 0.95 * len(keys)
    assert {row.spans[-1][1:3] for row in flagged_rows} == {(4, 44)}


@pytest.mark.parametrize("length", [24, 200])
def test_random_token_p_values_are_approximately_uniform(spark, length):
    alphabet = randomness.ENCODINGS[-1].alphabet
    keys = random_keys(alphabet, 500, length)
    p_values = evaluate(
        spark, lambda key: randomness.randomness_p_value(key, F.lit(alphabet)), keys
    ).values()
    assert 0.4 < sum(p < 0.5 for p in p_values) / len(keys) < 0.6
    assert sum(p < 0.01 for p in p_values) / len(keys) < 0.03


def test_long_tokens_are_checked_without_truncation(spark):
    (key,) = random_keys(randomness.ENCODINGS[-1].alphabet, 1, 200_000)
    docs_df = make_corpus_df(spark, [(1, key), (2, key + "z" * 5_000)])
    assert collect_rows(find_secrets(docs_df), "doc_id", "spans.end") == [
        (1, [200_000]),
        (2, []),
    ]


def test_computes_fdr_cutoff_per_length_bucket(spark):
    texts = [
        *STRUCTURED_NON_SECRETS[:2],
        *random_keys(randomness.ENCODINGS[-2].alphabet, 5, 70),
    ]
    cutoffs = compute_fdr_cutoffs(make_corpus_df(spark, enumerate(texts)), "text", 0.01)
    assert cutoffs.keys() == {"base62/4", "base62/5"}


def test_redacts_only_secrets(spark):
    key = "0123456789abcdef" * 2
    expected_redactions = {
        f'😀 token = "{key}" é': '😀 token = "[SECRET]" é',
        key: "[SECRET]",
        f"\ufeff{key}\ufeff{key}AKIA{'Q' * 16} end": "\ufeff[SECRET]\ufeff[SECRET] end",
        "password: short": "password: short",
        "passwd=hunter22 " * 3_000: "passwd=[SECRET] " * 3_000,
    }
    docs_df = make_corpus_df(
        spark, [*edge_case_rows(), *enumerate(expected_redactions, 100)]
    )
    redacted_df = redact_secrets(docs_df)
    assert redacted_df.dtypes == docs_df.dtypes
    expected = [*edge_case_rows(), *enumerate(expected_redactions.values(), 100)]
    assert_same_rows(collect_rows(redacted_df, "doc_id", "text"), expected)


def test_prefix_sums(spark):
    arrays_df = make_df(
        spark, "items array<int>", [(list(range(1, n + 1)),) for n in range(10)]
    )
    actual = sorted(
        row[0] for row in arrays_df.select(prefix_sums(F.col("items"))).collect()
    )
    assert actual == [[k * (k + 1) // 2 for k in range(1, n + 1)] for n in range(10)]


def test_handles_empty_input(spark):
    assert find_secrets(make_corpus_df(spark, [])).isEmpty()
