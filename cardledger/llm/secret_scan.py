"""Detect and redact secrets using only DataFrame operations.

Regexes detect password assignments, access keys and long hexadecimal strings. Every long token is
also scored by the tests in ``randomness``. The Benjamini-Hochberg procedure then determines, across
the whole corpus, which tokens are significantly non-random; the rest are reported as ``random``. It
is stratified by encoding and length bucket because the tests gain power with length.

The corpus is scanned twice, once for the cutoffs and once for the spans. No text is shuffled.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardledger.llm import randomness
from cardledger.llm.columns import let, prefix_sums, text_or_empty

PATTERN_KINDS = ("assign", "access", "hex")
RANDOM_KIND = "random"
KINDS = (*PATTERN_KINDS, RANDOM_KIND)
FALSE_DISCOVERY_RATE = 0.02
PLACEHOLDER = "[SECRET]"

ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_LENGTH = 6
ACCESS_KEY = "AKIA[A-Z0-9]{16,}"
HEX_STRING = "[0-9a-f]{24,}"
TOKEN = "[A-Za-z0-9+/_-]{20,}={0,2}"
MIN_RANDOM_BITS = 96

# Round p-values up to a grid so they can be ranked by counting instead of sorting.
_GRID_STEPS_PER_DECADE = 50
_GRID_FLOOR = 1e-20
_SPANS_TYPE = "array<struct<start: int, rank: int, end: int, value_start: int>>"


def find_secrets(
    docs_df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
) -> DataFrame:
    """Return each row's id and secret ``spans``, sorted by start and then by kind.

    Each span is ``(kind, start, end, value_start)``, in zero-based code points with an exclusive
    end. Spans of different kinds may overlap. An ``assign`` span starts at the variable name, and
    its secret at ``value_start``. ``false_discovery_rate`` bounds the expected fraction of tokens
    classified as structured that are actually random.

    Null and empty texts have no spans. Rows with duplicate ids are reported separately, and other
    columns are ignored. Empty input returns no rows.
    """
    cutoffs = compute_fdr_cutoffs(docs_df, text_col, false_discovery_rate)
    return docs_df.select(
        id_col, secret_spans(text_or_empty(text_col), cutoffs).alias("spans")
    )


def redact_secrets(
    docs_df: DataFrame,
    text_col: str = "text",
    placeholder: str = PLACEHOLDER,
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
) -> DataFrame:
    """Replace each contiguous range of secrets found by ``find_secrets`` with one ``placeholder``.

    Variable names in assignments are preserved. Texts without secrets, null texts and all other
    columns are unchanged.
    """
    cutoffs = compute_fdr_cutoffs(docs_df, text_col, false_discovery_rate)
    text = F.col(text_col)

    def redact(spans: Column) -> Column:
        redacted = F.array_join(_split_around_secrets(text, spans), placeholder)
        return F.when(F.size(spans) > 0, redacted).otherwise(text)

    return docs_df.withColumn(
        text_col, let(secret_spans(text_or_empty(text_col), cutoffs), redact)
    )


def compute_fdr_cutoffs(
    docs_df: DataFrame, text_col: str, fdr: float
) -> dict[str, int]:
    """Return the minimum ``evidence`` that rejects randomness in each stratum at the given FDR.

    A stratum is an encoding and a power-of-two length bucket, so there are at most 216. Strata
    with no rejections are omitted.
    """
    tokens = F.regexp_extract_all(text_or_empty(text_col), F.lit(TOKEN), 0)
    stratum_window = Window.partitionBy("stratum")
    rank = F.sum("count").over(stratum_window.orderBy(F.desc("evidence")))
    p_value = F.pow(F.lit(10), -F.col("evidence") / _GRID_STEPS_PER_DECADE)
    cutoffs_df = (
        docs_df.select(F.inline_outer(F.transform(tokens, _score_token_randomness)))
        .groupBy("stratum", "evidence")
        .count()
        .withColumn(
            "rejected", p_value <= fdr * rank / F.sum("count").over(stratum_window)
        )
        .filter("rejected")
        .groupBy("stratum")
        .agg(F.min("evidence"))
    )
    return dict(cutoffs_df.collect())


def secret_spans(text: Column, cutoffs: Mapping[str, int]) -> Column:
    """Compute the ``find_secrets`` spans from precomputed cutoffs. Also supports streaming."""
    entries = (F.lit(part) for entry in sorted(cutoffs.items()) for part in entry)
    cutoff_map = F.create_map(*entries).cast("map<string, int>")

    def get_assigned_value_length(match: Column) -> Column:
        length = F.length(F.regexp_extract(match, ASSIGNMENT, 2))
        return F.when(length >= MIN_ASSIGNED_LENGTH, length)

    def is_random(score: Column) -> Column:
        is_structured = score["evidence"] >= F.try_element_at(
            cutoff_map, score["stratum"]
        )
        return (score["bits"] >= MIN_RANDOM_BITS) & ~F.coalesce(
            is_structured, F.lit(False)
        )

    def get_random_token_length(match: Column) -> Column:
        return F.when(let(_score_token_randomness(match), is_random), F.length(match))

    def resolve_kind(span: Column) -> Column:
        offsets = (span[name].alias(name) for name in ("start", "end", "value_start"))
        return F.struct(F.get(F.lit(list(KINDS)), span["rank"]).alias("kind"), *offsets)

    spans = F.concat(
        _find_pattern_spans(text, "assign", ASSIGNMENT, get_assigned_value_length),
        _find_pattern_spans(text, "access", ACCESS_KEY, F.length),
        _find_pattern_spans(text, "hex", HEX_STRING, F.length),
        _find_pattern_spans(text, RANDOM_KIND, TOKEN, get_random_token_length),
    )
    return F.transform(F.sort_array(spans), resolve_kind)


def _find_pattern_spans(
    text: Column, kind: str, pattern: str, get_secret_length: Callable[[Column], Column]
) -> Column:
    """Return the spans of the ``pattern`` matches that contain a secret.

    ``get_secret_length`` returns the length of the secret at the end of a match, or null if none.
    """

    def build_span(match: Column, end: Column) -> Column:
        return F.struct(
            end - F.length(match),
            F.lit(KINDS.index(kind)),
            end,
            end - get_secret_length(match),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = prefix_sums(
            F.zip_with(gaps, matches, lambda a, b: F.length(a) + F.length(b))
        )
        spans = F.zip_with(matches, ends, build_span).cast(_SPANS_TYPE)
        secrets = F.filter(spans, lambda span: span["value_start"].isNotNull())
        return F.when(F.size(matches) > 0, secrets).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def _score_token_randomness(match: Column) -> Column:
    """Return a token's ``stratum``, maximum entropy in ``bits``, and ``evidence`` (binned -log p)."""
    token = F.substring_index(match, "=", 1)

    def compute_score(encoding: Column) -> Column:
        p_value = F.greatest(
            randomness.randomness_p_value(token, encoding["alphabet"]),
            F.lit(_GRID_FLOOR),
        )
        return F.struct(
            F.concat_ws("/", encoding["name"], F.floor(F.log2(F.length(token)))).alias(
                "stratum"
            ),
            F.round(F.length(token) * F.log2(F.length(encoding["alphabet"]))).alias(
                "bits"
            ),
            F.floor(-F.log10(p_value) * _GRID_STEPS_PER_DECADE).alias("evidence"),
        )

    return let(randomness.detect_encoding(token), compute_score)


def _split_around_secrets(text: Column, spans: Column) -> Column:
    """Return the text before, between and after secrets, merging adjacent or overlapping spans."""
    # With span starts and ends sorted independently, there is a gap where end i precedes start i + 1.
    gap_starts = F.array_prepend(F.sort_array(spans["end"]), 0)
    gap_ends = F.array_append(F.sort_array(spans["value_start"]), F.length(text))
    gaps = F.filter(
        F.zip_with(
            gap_starts,
            gap_ends,
            lambda a, b: F.struct(a.alias("start"), (b - a).alias("length")),
        ),
        lambda gap, i: (gap["length"] > 0) | (i == 0) | (i == F.size(spans)),
    )

    # Slice UTF-32 to avoid rescanning UTF-8 for each gap. The added BOM preserves a leading U+FEFF.
    def extract_gap(encoded: Column, gap: Column) -> Column:
        gap_bytes = F.substring(encoded, 4 * gap["start"] + 1, 4 * gap["length"])
        return F.decode(F.concat(F.lit(b"\x00\x00\xfe\xff"), gap_bytes), "UTF-32")

    utf32_text = F.encode(F.make_valid_utf8(text), "UTF-32")
    return let(
        utf32_text,
        lambda encoded: F.transform(gaps, lambda gap: extract_gap(encoded, gap)),
    )
