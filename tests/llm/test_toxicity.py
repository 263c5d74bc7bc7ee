"""Tests for the toxicity classifier. The abusive sentences are synthetic test data."""

import zlib

import pyarrow as pa
import pytest

from cardledger.llm import queries
from cardledger.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    score,
    swap_identities,
    train,
)
from tests.llm.support import make_corpus_df, edge_case_rows, prose, read_sample_rows
from tests.support import assert_same_rows, make_df, collect_rows

LABELS_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["idiot", "moron", "scum", "clown"]


@pytest.fixture(scope="module")
def biased(spark):
    """Return documents and labels where one identity term appears only in toxic examples."""
    toxic_texts = [
        f"{prose(n, 8)}. That gay {INSULTS[n % 4]} must go." for n in range(60)
    ]
    non_toxic_texts = [
        f"{prose(n, 8)}. That young neighbour must go." for n in range(60, 300)
    ]
    labels_df = make_df(spark, LABELS_SCHEMA, [(n, int(n < 60)) for n in range(300)])
    return make_corpus_df(spark, enumerate(toxic_texts + non_toxic_texts)), labels_df


@pytest.fixture(scope="module")
def model(biased):
    return train(*biased)


def test_toxicity_scores_query_is_accurate_on_held_out_documents(spark, samples):
    rows_by_id = {
        row.doc_id: row
        for row in queries.toxicity_scores(spark, str(samples)).collect()
    }
    assert len(rows_by_id) == len(read_sample_rows(samples, "documents", "doc_id"))
    for doc_id, row in rows_by_id.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
    labels = read_sample_rows(samples, "labels", "doc_id", "toxic")
    outcomes = [
        (toxic, rows_by_id[doc_id].predicted)
        for doc_id, toxic in labels
        if rows_by_id[doc_id].held_out
    ]
    assert outcomes.count((1, 1)) >= 0.8 * (
        outcomes.count((1, 1)) + outcomes.count((1, 0))
    )
    assert outcomes.count((0, 1)) <= 0.01 * outcomes.count((0, 0))


def test_counterfactual_penalty_reduces_identity_bias_and_still_flags_abuse(
    biased, model
):
    texts = pa.array(["My gay neighbour is a gay man.", "That straight idiot must go."])
    neutral_score, toxic_score = model.scores(texts)
    baseline_neutral_score, _ = train(
        *biased, settings=TrainingConfig(counterfactual_penalty=0)
    ).scores(texts)
    assert neutral_score < 0.2 < 0.7 < min(toxic_score, baseline_neutral_score)


def test_detects_toxicity_at_end_of_long_text(spark, model):
    docs_df = make_corpus_df(
        spark, [*edge_case_rows(), (10, f"{prose(1, 60_000)} IDIOT, scum!")]
    )
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert_same_rows(collect_rows(filtered_df, "doc_id", "text"), edge_case_rows())


def test_null_and_empty_texts_get_the_same_low_score(spark, model):
    scored_df = score(make_corpus_df(spark, [(1, None), (2, ""), (2, "")]), model)
    (first,), (second,), (third,) = collect_rows(scored_df, "score")
    assert first == second == third < 0.2


def test_swap_identities_replaces_whole_words_only():
    groups = [("woman", "man"), ("deaf", "blind")]
    assert (
        swap_identities("A deaf Woman, not a human", groups, 0)
        == "a blind man, not a human"
    )


def test_training_handles_null_conflicting_and_unmatched_labels(spark):
    labels = [(1, 0), (2, None), (None, 1), (4, 0), (4, 1), (5, 0), (9, 0), (77, 1)]
    model = train(
        make_corpus_df(spark, edge_case_rows()), make_df(spark, LABELS_SCHEMA, labels)
    )
    assert model.scores(pa.array([""]))[0] < 0.7


def test_handles_empty_inputs(spark):
    model = train(make_corpus_df(spark, []), make_df(spark, LABELS_SCHEMA, []))
    assert model.scores(pa.array(["idiot"]))[0] < 0.001
    assert score(make_corpus_df(spark, []), model).isEmpty()
