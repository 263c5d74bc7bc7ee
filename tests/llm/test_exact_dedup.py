from pyspark.sql import functions as F

from cardledger.llm import queries, queries_sql
from cardledger.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    aggregate_heavy_hitters,
)
from tests.llm.support import make_corpus_df, edge_case_rows, query_duckdb_rows
from tests.support import assert_same_rows, collect_ids, get_physical_plan, collect_rows


def test_query_matches_sql_without_python_udfs(spark, samples):
    result = queries.exact_duplicates(spark, str(samples))
    assert_same_rows(
        result.collect(),
        query_duckdb_rows(samples, "documents", queries_sql.EXACT_DUPLICATES),
    )
    assert "Arrow" not in get_physical_plan(
        result
    ) and "Python" not in get_physical_plan(result)


def test_handles_edge_case_rows(spark):
    assert collect_rows(
        find_exact_duplicates(make_corpus_df(spark, edge_case_rows())).drop("digest")
    ) == [
        (None, None, 1, True),
        (None, 5, 2, False),
        (-8, -8, 1, True),
        (1, 2, 2, False),
        (2, 2, 2, True),
        (3, 3, 1, True),
        (4, 4, 2, True),
        (4, 4, 2, True),
        (5, 5, 1, True),
        (5, 5, 2, True),
        (9, 9, 1, True),
    ]


def test_dedup_keeps_one_row_per_text_and_preserves_columns(spark):
    docs = make_corpus_df(spark, edge_case_rows())
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert collect_rows(deduped_df, "doc_id", "digest") == [
        (doc_id, "own digest") for doc_id in (None, -8, 2, 3, 4, 5, 5, 9)
    ]


def test_finds_heavy_hitters_with_few_counters(spark):
    skewed_key = (
        F.when(F.col("id") % 3 == 0, -1)
        .when(F.col("id") % 7 == 0, -2)
        .otherwise(F.col("id"))
    )
    digests_df = spark.range(0, 6_000, numPartitions=5).withColumn("digest", skewed_key)
    heavy_hitters = collect_rows(aggregate_heavy_hitters(digests_df, counters=128))
    assert heavy_hitters == [(-2, 5_999, 572), (-1, 5_997, 2_000)]


def test_heavy_hitter_split_does_not_change_result(spark):
    docs = make_corpus_df(
        spark, [(n, "hot" if n % 3 == 0 else f"rare {n // 4}") for n in range(300)]
    )
    assert collect_rows(find_exact_duplicates(docs, counters=16)) == collect_rows(
        find_exact_duplicates(docs)
    )
    expected_df = (
        find_exact_duplicates(docs).filter("kept").select(F.col("doc_id").alias("id"))
    )
    assert [
        row[0]
        for row in collect_rows(drop_exact_duplicates(docs, counters=16), "doc_id")
    ] == collect_ids(expected_df)


def test_handles_empty_input(spark):
    assert (
        find_exact_duplicates(make_corpus_df(spark, [])).isEmpty()
        and drop_exact_duplicates(make_corpus_df(spark, [])).isEmpty()
    )
