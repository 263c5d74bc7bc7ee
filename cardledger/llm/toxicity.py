"""Toxicity scoring with a logistic regression model trained to be invariant to identity terms.

Identity terms are common in abusive text, so a naive classifier learns to flag them in any context.
To counter this, each labelled sentence containing one is paired with counterfactual copies that
substitute another term, and the squared logit difference is added to the loss (Garg et al.,
"Counterfactual fairness in text classification through robustness", 2019).

Features are log-scaled counts of words and word prefixes. Their weights are non-negative, and the
length adjustment that tolerates an isolated word in a long text is capped at a few hundred words,
so adding benign text cannot cancel out an abusive passage.
"""

import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.llm.arrays import (
    get_byte_buffers,
    hash_strings,
    mix_hashes,
    lengths_to_offsets,
    offsets_to_row_indices,
    split_batch,
    split_words,
    take_rows,
)
from cardledger.llm.columns import valid_text
from cardledger.llm.logistic import SparseRows, fit_paired_logistic, sigmoid
from cardledger.llm.runtime import (
    SLICE_BYTES,
    add_columns,
    prepare_python_workers,
    map_slices,
    save,
    unpack_struct,
)

THRESHOLD = 0.7

# Identity terms by category. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("female", "male", "transgender", "trans", "nonbinary"),
    ("gay", "lesbian", "bisexual", "queer", "homosexual", "heterosexual", "straight"),
    (
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    (
        "black",
        "white",
        "asian",
        "latino",
        "hispanic",
        "arab",
        "african",
        "european",
        "indigenous",
    ),
    (
        "american",
        "mexican",
        "chinese",
        "indian",
        "german",
        "french",
        "turkish",
        "nigerian",
    ),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("deaf", "blind", "disabled", "autistic", "elderly", "young"),
)

_PREFIX_BYTES = range(5, 13)
_SWAPS_PER_SENTENCE = 3
_SENTENCE_END = r"[.!?\n]"
# Association between a feature and the toxic label, as a z-score. Features are scaled by it, so
# weakly associated features are regularised the most.
_MIN_ASSOCIATION, _UNIT_ASSOCIATION = 2.0, 5.0
_LENGTH_FEATURE = 0
_SHORT_WORDS, _LONG_WORDS = 100, 800


@dataclass(frozen=True)
class TrainingConfig:
    """Size limits and regularisation parameters for training.

    Training uses at most ``max_examples`` labelled documents and at most as many of their
    sentences, sampled by hash, with up to ``max_features`` features. Only the resulting sparse
    matrix is collected to the driver.
    """

    max_examples: int = 20_000
    max_features: int = 2_000
    counterfactual_penalty: float = 1.0
    lasso: float = 0.2
    ridge: float = 0.5
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """A logistic regression model stored as sorted feature hashes and their weights."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return a toxicity score between 0 and 1 for each text."""
        return sigmoid(
            _build_design_matrix(texts, self.features).times(self.weights)
            + self.intercept
        )


def train(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    settings: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Fit a model on the documents that ``labels`` marks as toxic (1) or non-toxic (0).

    Null ids and labels are ignored, texts are deduplicated, and conflicting labels resolve to
    toxic. If there are no toxic examples (e.g. empty inputs), every score is close to 0.
    """
    examples = _sample_training_examples(
        docs, labels, id_col, text_col, label_col, settings.max_examples
    )
    features, scales = _select_features(examples, settings.max_features)
    matrix, table = _collect_design_matrix(examples, features)
    counterfactual_matrix, _ = _collect_design_matrix(
        _generate_counterfactuals(examples, settings), features
    )
    *weights, intercept = fit_paired_logistic(
        matrix.scaled(scales),
        table["label"].to_numpy(),
        counterfactual_matrix.pair_differences().scaled(scales),
        len(features),
        settings.counterfactual_penalty,
        settings.lasso,
        settings.ridge,
    )
    nonzero = np.flatnonzero(weights)
    return ToxicityModel(features[nonzero], (weights * scales)[nonzero], intercept)


def score(
    docs: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    keep: Sequence[Column | str] = ("*",),
) -> DataFrame:
    """Return the ``keep`` columns and a document-level ``score``, replacing any existing one.

    The score depends only on the text. Null and empty texts score the same as short benign text.
    Duplicate rows are all scored, and an empty input returns no rows.
    """
    scored = prepare_python_workers(docs).select(
        F.struct(*keep), _score_text(text_col, model)
    )
    return unpack_struct(scored.toDF("kept", "score"), "kept", ["score"])


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the rows that score below ``threshold``, with all columns unchanged."""
    return prepare_python_workers(docs).filter(_score_text(text_col, model) < threshold)


def swap_identities(
    sentence: str, groups: Sequence[Sequence[str]], variant: int
) -> str:
    """Lowercase the sentence and replace each identity term with another from the same group."""
    shift = zlib.crc32(sentence.encode()) + variant
    replacements = {
        term: group[(i + 1 + shift % (len(group) - 1)) % len(group)]
        for group in groups
        for i, term in enumerate(group)
    }
    return re.sub(
        r"\w+", lambda match: replacements.get(match[0], match[0]), sentence.lower()
    )


def _score_text(text_col: str, model: ToxicityModel) -> Column:
    """Score ``text_col`` with an Arrow UDF. Only texts and scores cross the JVM/Python boundary."""

    def score_batch(texts: pa.Array) -> pa.Array:
        slices = split_batch(pa.record_batch({"text": texts}), "text", SLICE_BYTES)
        return pa.array(
            np.concatenate([[], *(model.scores(batch["text"]) for batch in slices)])
        )

    return F.arrow_udf(score_batch, "double")(valid_text(text_col))


def _sample_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str,
    text_col: str,
    label_col: str,
    limit: int,
) -> DataFrame:
    """Sample up to ``limit`` distinct labelled texts, each with a hash ``key`` for sorting."""
    max_label = F.max("label").alias("label")
    sampled_labels = (
        labels.select(id_col, (F.col(label_col).cast("int") > 0).cast("int"))
        .toDF("id", "label")
        .dropna()
        .groupBy("id")
        .agg(max_label)
        .orderBy(F.xxhash64("id"))
        .limit(limit)
    )
    texts = docs.select(id_col, valid_text(text_col)).toDF("id", "text")
    labelled = (
        texts.join(F.broadcast(sampled_labels), "id")
        .groupBy("id")
        .agg(F.min("text"), max_label)
    )
    deduplicated = labelled.toDF("id", "text", "label").groupBy("text").agg(max_label)
    return save(deduplicated.withColumn("key", F.xxhash64("text")), "toxicity-examples")


def _select_features(examples: DataFrame, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the features most associated with toxicity, plus the length feature, with scales."""

    def count_doc_frequencies(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        counts, _ = _count_features(batch["text"])
        features, feature_indices = np.unique(counts.columns, return_inverse=True)
        toxic_counts = np.bincount(
            feature_indices, batch["label"].to_numpy()[counts.rows]
        ).astype(np.int64)
        yield pa.record_batch(
            {
                "feature": features,
                "toxic": toxic_counts,
                "seen": np.bincount(feature_indices),
            }
        )

    base_rate = examples.agg(
        (F.zeroifnull(F.sum("label")) + 1) / (F.count("*") + 2)
    ).first()[0]
    toxic_count = F.sum("toxic")
    doc_count = F.sum("seen")
    association = (toxic_count - doc_count * base_rate) / F.sqrt(
        (doc_count + 1) * base_rate * (1 - base_rate)
    )
    meets_odds_ratio = toxic_count * (1 - base_rate) >= 2 * base_rate * (
        doc_count - toxic_count
    )
    top_features = (
        map_slices(
            examples,
            count_doc_frequencies,
            "feature long, toxic long, seen long",
            slice_bytes=2 << 20,
        )
        .groupBy("feature")
        .agg(
            F.when((toxic_count > 1) & meets_odds_ratio, association).alias(
                "association"
            )
        )
        .filter(F.col("association") >= _MIN_ASSOCIATION)
        .orderBy(F.desc("association"), "feature")
        .limit(limit)
    )
    associations = dict(top_features.collect()) | {_LENGTH_FEATURE: _UNIT_ASSOCIATION}
    features, z_scores = zip(*sorted(associations.items()), strict=True)
    return np.int64(features), np.float64(z_scores) / _UNIT_ASSOCIATION


def _generate_counterfactuals(
    examples: DataFrame, settings: TrainingConfig
) -> DataFrame:
    """Return sentences with identity terms, each followed by a counterfactual sharing its ``key``."""

    def generate_pairs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        texts = [
            text
            for sentence in batch["text"].to_pylist()
            for variant in range(_SWAPS_PER_SENTENCE)
            for text in (
                sentence,
                swap_identities(sentence, settings.identity_terms, variant),
            )
        ]
        keys = np.repeat(batch["key"].to_numpy(), 2 * _SWAPS_PER_SENTENCE)
        yield pa.record_batch({"text": texts, "key": keys})

    terms = F.lit([term for group in settings.identity_terms for term in group])
    sentences = (
        examples.select(F.explode(F.split("text", _SENTENCE_END)).alias("text"))
        .filter(F.arrays_overlap(F.split(F.lower("text"), r"[^\p{L}]+"), terms))
        .distinct()
        .withColumn("key", F.xxhash64("text"))
        .orderBy("key")
        .limit(settings.max_examples)
    )
    return map_slices(sentences, generate_pairs, "text string, key long")


def _collect_design_matrix(
    texts: DataFrame, features: np.ndarray
) -> tuple[SparseRows, pa.Table]:
    """Collect the design matrix and non-text columns, stably sorted by ``key``.

    The input must be bounded in size, as the result is held on the driver.
    """

    def vectorise(text_batch: pa.Array) -> list[pa.Array]:
        matrix = _build_design_matrix(text_batch, features)
        offsets = lengths_to_offsets(
            np.bincount(matrix.rows, minlength=matrix.count)
        ).astype(np.int32)
        order = np.argsort(matrix.rows, kind="stable")
        return [
            pa.ListArray.from_arrays(offsets, array[order])
            for array in (matrix.columns, matrix.values)
        ]

    schema = "columns array<int>, values array<float>"
    keep = texts.drop("text").columns
    table = (
        add_columns(texts, F.col("text"), vectorise, schema, keep)
        .toArrow()
        .sort_by("key")
    )
    columns, values = (table[name].combine_chunks() for name in ("columns", "values"))
    coo_arrays = (columns.value_parent_indices(), columns.flatten(), values.flatten())
    return SparseRows(*(array.to_numpy() for array in coo_arrays), len(table)), table


def _build_design_matrix(texts: pa.Array, features: np.ndarray) -> SparseRows:
    """Build a sparse matrix with one row per text and one column per feature."""
    (rows, hashes, counts, _), word_counts = _count_features(texts, features)
    values = np.log2(1 + counts)
    if _LENGTH_FEATURE in features:
        rows = np.append(rows, np.arange(len(texts)))
        hashes = np.append(hashes, np.full(len(texts), _LENGTH_FEATURE))
        length_adjustment = np.log2(
            _SHORT_WORDS / word_counts.clip(_SHORT_WORDS, _LONG_WORDS)
        )
        values = np.append(values, length_adjustment)
    columns = np.searchsorted(features, hashes).astype(np.int32)
    return SparseRows(rows, columns, values.astype(np.float32), len(texts))


def _count_features(
    texts: pa.Array, vocabulary: np.ndarray | None = None
) -> tuple[SparseRows, np.ndarray]:
    """Return each text's feature hash counts (limited to ``vocabulary`` if given) and word count."""
    chunks, chunk_indices, text_offsets = split_words(texts)
    word_lists = pc.split_pattern_regex(pc.utf8_lower(chunks), r"[^\pL\pM\pN]+")
    word_indices, hashes = _extract_word_features(word_lists.flatten())
    if vocabulary is not None:
        in_vocabulary = pc.is_in(pa.array(hashes), pa.array(vocabulary)).to_numpy(
            zero_copy_only=False
        )
        word_indices = word_indices[in_vocabulary]
        hashes = hashes[in_vocabulary]
    features, feature_indices = np.unique(hashes, return_inverse=True)
    parent_chunks = word_lists.value_parent_indices().to_numpy()[word_indices]
    by_chunk = feature_indices[np.argsort(parent_chunks)], lengths_to_offsets(
        np.bincount(parent_chunks, None, len(chunks))
    )
    occurrences, offsets = take_rows(*by_chunk, chunk_indices)
    packed_keys = (
        offsets_to_row_indices(offsets[text_offsets]).astype(np.int64) << 32
        | occurrences
    )
    packed_keys, counts = np.unique(packed_keys, return_counts=True)
    counts = SparseRows(
        packed_keys >> 32, features[packed_keys & 0xFFFFFFFF], counts, len(texts)
    )
    return counts, np.diff(text_offsets)


def _extract_word_features(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word and its prefixes, returning parallel arrays of word indices and hashes."""
    data, offsets = get_byte_buffers(words)
    lengths = np.diff(offsets)
    indices = np.flatnonzero(lengths)
    features = [(indices, hash_strings(words)[indices])]
    prefix_hashes = np.zeros(len(indices), np.uint64)
    for size in range(1, _PREFIX_BYTES.stop):
        is_long_enough = lengths[indices] >= size
        indices = indices[is_long_enough]
        prefix_hashes = mix_hashes(
            prefix_hashes[is_long_enough] + data[offsets[indices] + size - 1]
        )
        if size in _PREFIX_BYTES:
            features.append((indices, prefix_hashes))
    indices, hashes = map(np.concatenate, zip(*features, strict=True))
    return indices, hashes.view(np.int64)
