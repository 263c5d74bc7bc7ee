"""End-to-end tests for the corpus pipeline. The insults and password are synthetic test data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import corpus_pipeline
from cardledger.llm.runtime import save
from tests.llm.support import make_corpus_df, edge_case_rows, prose, read_sample_rows
from tests.support import collect_rows


def run_stages(spark, docs: DataFrame, data_dir) -> list[DataFrame]:
    results = [docs]
    for name, stage in corpus_pipeline.STAGES:
        results.append(save(stage(spark, results[-1], str(data_dir)), name))
    return results[1:]


def test_applies_each_stage_and_preserves_clean_documents(spark, samples):
    injected_rows = [
        (10, f"{prose(10, 30)} you stupid worthless idiot, pathetic scum"),
        (11, prose(11, 200)),
        (12, prose(11, 200)),
        (13, f"{prose(11, 200)} and a little more"),
        (14, "my password = tr0ub4dor"),
    ]
    docs = make_corpus_df(spark, edge_case_rows() + injected_rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    *cleaned_dfs, packed_df = run_stages(spark, docs, samples)
    assert all(result.dtypes == docs.dtypes for result in cleaned_dfs)
    assert [
        [doc_id for (doc_id,) in collect_rows(result, "doc_id")]
        for result in cleaned_dfs
    ] == [
        [None, None, -8, 1, 2, 3, 4, 4, 5, 5, 9, 11, 12, 13, 14],
        [None, -8, 2, 3, 4, 5, 5, 9, 12, 13, 14],
        [None, -8, 2, 4, 5, 5, 9, 12, 14],
        [None, -8, 2, 4, 5, 5, 9, 12, 14],
    ]
    redacted_df = cleaned_dfs[-1].filter("doc_id = 14")
    assert collect_rows(redacted_df, "text", "n_chars") == [
        ("my password = [SECRET]", 22)
    ]
    assert collect_rows(packed_df.filter("piece = 0"), "doc_id") == collect_rows(
        cleaned_dfs[-1], "doc_id"
    )


def test_full_pipeline_packs_most_distinct_documents(spark, sample_data):
    data_dir = sample_data / "sf0.001"
    texts = dict(read_sample_rows(data_dir, "documents", "doc_id", "text"))
    packed_df = corpus_pipeline.run(spark, str(data_dir))
    retained = [
        texts[doc_id]
        for (doc_id,) in collect_rows(packed_df.filter("piece = 0"), "doc_id")
    ]
    assert (
        0.7 * len(texts)
        < len(retained)
        == len(set(retained))
        < len(set(texts.values()))
    )


def test_handles_empty_input(spark, samples):
    assert all(
        result.isEmpty()
        for result in run_stages(spark, make_corpus_df(spark, []), samples)
    )
