import zlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.llm import queries, sharding
from cardledger.llm.sharding import (
    assign_shards,
    place_by_dot_product,
    stored_size,
    write_shards,
)
from tests.llm.support import make_corpus_df, edge_case_rows, prose, read_sample_rows
from tests.support import assert_same_rows, collect_rows


def shard_skew_ratio(sharded_df: DataFrame, metric) -> float:
    loads = [
        load for _, load in sharded_df.groupBy("shard").agg(F.sum(metric)).collect()
    ]
    return max(loads) / min(loads)


def assert_contiguous_slots(sharded_df: DataFrame) -> None:
    for _, slots in sharded_df.groupBy("shard").agg(F.collect_list("slot")).collect():
        assert sorted(slots) == list(range(len(slots)))


def test_query_balances_shards_and_colocates_duplicate_texts(spark, samples):
    sharded_df = queries.balanced_shards(spark, str(samples)).cache()
    texts_by_id = dict(read_sample_rows(samples, "documents", "doc_id", "text"))
    expected = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()))
        for doc_id, text in texts_by_id.items()
    ]
    assert_same_rows(collect_rows(sharded_df, "doc_id", "size", "text_crc32"), expected)
    text_shard_pairs = {
        (texts_by_id[doc_id], shard)
        for doc_id, shard in collect_rows(sharded_df, "doc_id", "shard")
    }
    assert len(text_shard_pairs) == len(set(texts_by_id.values()))
    assert {shard for _, shard in text_shard_pairs} == set(range(24))
    assert shard_skew_ratio(sharded_df, "size") < 1.01
    assert_contiguous_slots(sharded_df)


def test_dot_product_placement_matches_items_to_remaining_capacity():
    remaining_capacity = np.array([[1.0, 0.1, 0.9], [1.0, 0.9, 0.1], [0.05, 9.0, 9.0]])
    sizes = np.array([[0.1, 0.3, 0.0], [0.1, 0.0, 0.3]])
    assert place_by_dot_product(sizes, remaining_capacity).tolist() == [1, 0]


def test_batched_assignment_balances_bytes_tokens_and_rows(spark, monkeypatch):
    monkeypatch.setattr(sharding, "GROUPS_PER_LOT", 700)
    docs_df = make_corpus_df(
        spark, [(n, prose(n, 2_000 if n < 5 else 3 + n % 50)) for n in range(3_000)]
    )
    tokens = F.col("doc_id") % 11
    sharded_df = assign_shards(docs_df, 4, tokens=tokens).cache()
    assert shard_skew_ratio(sharded_df, stored_size()) < 1.01
    assert (
        shard_skew_ratio(sharded_df, tokens) < 1.05
        and shard_skew_ratio(sharded_df, F.lit(1)) < 1.05
    )


def test_splits_group_exceeding_shard_capacity(spark):
    docs_df = make_corpus_df(
        spark, [(n, prose(n if n % 3 else 0, 20)) for n in range(900)]
    )
    sharded_df = assign_shards(docs_df, 8).cache()
    assert shard_skew_ratio(sharded_df, stored_size()) < 1.02
    assert_contiguous_slots(sharded_df)


def test_writes_all_edge_case_rows(spark, tmp_path):
    write_shards(make_corpus_df(spark, edge_case_rows()), str(tmp_path / "shards"), 3)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(collect_rows(written_df, "doc_id", "text"), edge_case_rows())
    assert collect_rows(written_df.select("group", "row").distinct()) == [
        ("own group", "own row")
    ]
    assert_contiguous_slots(written_df)


def test_handles_empty_input(spark):
    assert assign_shards(make_corpus_df(spark, []), 3).isEmpty()
