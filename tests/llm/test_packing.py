import math
import os
import random
import zlib
from itertools import accumulate, groupby

import numpy as np
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from cardledger.llm import bpe, queries
from cardledger.llm.grouping_ga import Island
from cardledger.llm.packing import (
    EvolutionConfig,
    assemble_sequences,
    split_into_pieces,
    pack,
)
from tests.llm.support import make_corpus_df, edge_case_rows, read_sample_rows
from tests.support import assert_same_rows, make_df, collect_rows


def validate_and_count_sequences(packed_df: DataFrame, capacity: int) -> int:
    """Assert that all sequences are contiguous and within capacity, and return their count."""
    sequences = groupby(
        collect_rows(packed_df, "sequence_id", "offset", "length"), lambda row: row[0]
    )
    count = 0
    for _, pieces in sequences:
        _, offsets, lengths = zip(*pieces, strict=True)
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= capacity
        count += 1
    return count


def expected_pieces(rows: list[tuple]) -> list[tuple]:
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_TOKENIZER)
    )
    pieces = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), 4096)):
            piece = ids[start : start + 4096]
            pieces.append((doc_id, piece_index, start, len(piece), piece.tobytes()))
    return pieces


def exact_fit_triplet_lengths(num_bins: int) -> list[int]:
    """Generate length triplets that sum to 100, an optimal packing best-fit decreasing misses."""
    rng = random.Random(num_bins)
    pairs = [(rng.randint(36, 48), rng.randint(26, 32)) for _ in range(num_bins)]
    return [
        length
        for first, second in pairs
        for length in (first, second, 100 - first - second)
    ]


def test_query_matches_reference_pieces_and_minimizes_sequence_count(spark, samples):
    packed_df = queries.packed_pieces(spark, str(samples))
    pieces = expected_pieces(read_sample_rows(samples, "documents", "doc_id", "text"))
    expected = [(*piece[:4], zlib.crc32(piece[4])) for piece in pieces]
    assert_same_rows(
        collect_rows(packed_df, "doc_id", "piece", "start", "length", "ids_crc32"),
        expected,
    )
    assert validate_and_count_sequences(packed_df, 4096) == math.ceil(
        sum(piece[3] for piece in pieces) / 4096
    )


def test_handles_edge_case_rows(spark):
    rows = [*edge_case_rows(), (10, "a " * 4095), (11, "a " * 4096)]
    packed_df = pack(queries.tokenize_into_pieces(make_corpus_df(spark, rows)), 4096)
    assert_same_rows(
        collect_rows(packed_df.drop("sequence_id", "offset")), expected_pieces(rows)
    )
    validate_and_count_sequences(packed_df, 4096)


def test_island_ga_outperforms_best_fit_decreasing(spark):
    lengths = exact_fit_triplet_lengths(40)
    island = Island(np.array(lengths), 100)
    packed_df = pack(
        make_df(spark, "length int", zip(lengths)),
        100,
        search=EvolutionConfig(epochs=4),
    )
    assert (
        40
        <= validate_and_count_sequences(packed_df, 100)
        < island.cost(island.founders()[0])[0]
    )


def test_crossover_assigns_each_item_once_and_inherits_whole_bins():
    island = Island(np.array(exact_fit_triplet_lengths(30)), 100)
    recipient, donor = island.founders()[:2]
    for _ in range(20):
        child = island.cross(donor, recipient)
        assert 0 < island.fills(child).min() <= island.fills(child).max() <= 100
        assert any(len(set(child[donor == bin_id])) == 1 for bin_id in set(donor))


def test_repacks_underfilled_bins_across_shards(spark):
    packed_df = pack(
        make_df(spark, "length int", [(1,)] * 1_000),
        64,
        search=EvolutionConfig(100, epochs=1),
    )
    assert packed_df.count() == 1_000
    assert validate_and_count_sequences(packed_df, 64) <= 18


def test_handles_edge_case_lengths_and_conflicting_columns(spark):
    rows = [
        (None, "a", "x"),
        (0, "b", "x"),
        (-3, "c", "x"),
        (25, "d", "x"),
        (4, "e", "x"),
    ]
    packed_df = pack(
        make_df(spark, "size int, item string, offset string", rows), 10, "size"
    )
    seq_ids = dict(collect_rows(packed_df, "item", "sequence_id"))
    assert packed_df.dtypes[2] == ("offset", "bigint")
    assert seq_ids["a"] == seq_ids["b"] == seq_ids["c"] == seq_ids["e"] != seq_ids["d"]


def test_assembled_sequences_concatenate_piece_token_ids(spark):
    def to_bytes(*token_ids: int) -> bytes:
        return np.array(token_ids, "<u4").tobytes()

    encoded_df = make_df(
        spark,
        "doc_id long, token_ids binary",
        [(1, to_bytes(5, 6, 7, 8, 9)), (2, None)],
    )
    sequences_df = assemble_sequences(pack(split_into_pieces(encoded_df, 4, 1), 4))
    assert collect_rows(sequences_df.drop("sequence_id")) == [
        (to_bytes(5, 6, 7, 8), [1], [0]),
        (to_bytes(9, 1, 1), [1, 2], [0, 2]),
    ]


def test_handles_empty_input(spark):
    assert pack(queries.tokenize_into_pieces(make_corpus_df(spark, [])), 4096).isEmpty()
