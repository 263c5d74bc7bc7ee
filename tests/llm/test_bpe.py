import hashlib
import os
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cardledger.llm import bpe, queries
from cardledger.llm.arrays import get_byte_buffers
from cardledger.llm.lexicon import Lexicon
from tests.llm.support import make_corpus_df, edge_case_rows, read_sample_rows
from tests.support import assert_same_rows, make_df, collect_rows

EDGE_CASE_TEXTS = [
    *"it's WE'LL 'sample' ''d rock'n'roll 3.14 a1b --> </w>".split(),
    *"İstanbul ΟΔΟΣ ẞ ǅ ſ ŉ Ÿ ½ ² x×y".split(),
    *(
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "<|startoftext",
        "e\u0301",
        "\u0301",
        "\u212b",
        "한\u11ab",
    ),
    *(" ", "\n", "\u00a0", "\u2003", "\x1c", "\x85", "\u200b", "\ufeff"),
    *("\x00", "\x7f", "👩\u200d👩\u200d👧"),
    *("a" * 49, "ab" * 70, "!" * 100, "the"),
]


@pytest.fixture(scope="module")
def folder() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="module")
def library(folder) -> Tokenizer:
    return Tokenizer.from_file(str(folder / bpe.DEFAULT_TOKENIZER))


@pytest.fixture(scope="module")
def model():
    return bpe.load_tokenizer()


def round_trip(tokenizer: Tokenizer, text: str | None) -> tuple[bytes, str]:
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array(ids, "<u4").tobytes(), tokenizer.decode(
        ids, skip_special_tokens=False
    )


def lookup_token_ids(lexicon: Lexicon, words: list[bytes]) -> list[list[int]]:
    ids, offsets = lexicon.look_up(*get_byte_buffers(pa.array(words, pa.binary())))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


def test_query_matches_reference_tokenizer(spark, samples, library):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        ids, decoded = round_trip(library, text)
        digests = (hashlib.sha256(part).hexdigest() for part in (ids, decoded.encode()))
        return doc_id, len(ids) // 4, *digests

    expected = [
        build_expected_row(*row)
        for row in read_sample_rows(samples, "documents", "doc_id", "text")
    ]
    assert_same_rows(queries.token_round_trips(spark, str(samples)).collect(), expected)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_TEXTS) | st.text(max_size=4)).map("".join),
        min_size=1,
    )
)
def test_encoding_matches_reference_for_arbitrary_text(library, model, texts):
    encoded = bpe.encode_texts(pa.array(texts), model, Lexicon.compile({}))
    assert encoded.to_pylist() == [round_trip(library, text)[0] for text in texts]


def test_encoding_matches_reference_for_latin_characters(library, model):
    texts = [
        f"a{chr(code)}b {chr(code)}{chr(code)}. 1{chr(code)}" for code in range(0x250)
    ]
    encoded = bpe.encode_texts(pa.array(texts), model, Lexicon.compile({}))
    assert encoded.to_pylist() == [round_trip(library, text)[0] for text in texts]


def test_handles_edge_case_rows(spark, library, model):
    rows = [*edge_case_rows(), (10, "ab" * 50_000), (11, " ".join(EDGE_CASE_TEXTS * 2))]
    decoded_df = bpe.decode(bpe.encode(make_corpus_df(spark, rows), model), model)
    expected = [
        (doc_id, *round_trip(library, text), "own kept") for doc_id, text in rows
    ]
    assert_same_rows(
        collect_rows(decoded_df, "doc_id", "token_ids", "decoded", "kept"), expected
    )


def test_lexicon_hits_skip_bpe_merges(spark, library, model):
    lexicon = Lexicon.compile({b"cat": (7, 8, 9)})
    encoded_df = bpe.encode(
        make_corpus_df(spark, [(1, "Cat cats")]), model, lexicon=lexicon
    )
    expected = np.array([7, 8, 9], "<u4").tobytes() + round_trip(library, "cats")[0]
    assert encoded_df.first().token_ids == expected


def test_lexicon_keeps_most_frequent_words(spark, model):
    docs = make_corpus_df(
        spark, [(1, "One, one two"), (2, "ONE two three three two one four")]
    )
    lexicon = bpe.build_lexicon(docs, model, size=2)
    token_ids = lookup_token_ids(lexicon, [b"one", b"two", b"three", b"four"])
    assert list(map(bool, token_ids)) == [True, True, False, False]


@settings(deadline=None)
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=5).map(str.encode),
        st.lists(st.integers(0, 3), min_size=1, max_size=3),
    ),
    st.lists(st.text("abcé", max_size=6).map(str.encode)),
)
def test_memory_mapped_lexicon_returns_exactly_its_entries(
    tmp_path_factory, entries, extra_words
):
    path = tmp_path_factory.mktemp("lexicon") / "words"
    path.write_bytes(Lexicon.compile(entries).to_bytes())
    words = [*entries, *extra_words]
    assert lookup_token_ids(Lexicon.open(str(path)), words) == [
        entries.get(word, []) for word in words
    ]


def test_words_with_different_outputs_share_suffix_states():
    stems = {b"walk": 1, b"talk": 2, b"balk": 3}
    entries = {
        stem + suffix: (n, len(suffix))
        for stem, n in stems.items()
        for suffix in (b"ing", b"ed")
    }
    # States: start, one after each letter of "?alk", "in" and "e", end of word, and final.
    assert Lexicon.compile(entries).state_count == 10


def test_decode_ignores_null_and_unknown_ids(spark, library, model):
    ids = [320, 60_000, 321]
    df = make_df(
        spark, "token_ids binary", [(None,), (np.array(ids, "<u4").tobytes(),)]
    )
    assert collect_rows(bpe.decode(df, model), "decoded") == [
        ("",),
        (library.decode(ids),),
    ]


def test_rejects_unsupported_tokenizer(folder):
    with pytest.raises(ValueError, match="word ends"):
        bpe.load_tokenizer(str(folder / "byte_bpe_50k.json"))


def test_handles_empty_input(spark, model):
    assert bpe.decode(bpe.encode(make_corpus_df(spark, []), model), model).isEmpty()
