"""Encode and decode a corpus with an end-of-word BPE tokenizer and a lexicon of frequent words.

Spark computes word counts for the corpus. The most frequent words are encoded once and compiled
into a finite-state transducer (``lexicon``), which every task memory-maps. Other words fall back to
the BPE merge rules, so the ids match the ``tokenizers`` library regardless of the lexicon.

Token ids are stored as one binary value per text, packed as little-endian unsigned 32-bit integers.
"""

import os
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.llm.arrays import (
    to_binary_array,
    get_byte_buffers,
    split_words,
    take_rows,
)
from cardledger.llm.bpe_model import SHORT_WORD_BYTES, BpeModel
from cardledger.llm.columns import valid_text
from cardledger.llm.lexicon import Lexicon
from cardledger.llm.runtime import add_columns, map_slices, distribute_file

DEFAULT_TOKENIZER = "word_bpe_49k.json"
LEXICON_WORDS = 150_000
ID_BYTES = 4

# Each distinct word is encoded once per slice, so larger slices reduce repeated work.
_SLICE_BYTES = 8 << 20


def load_tokenizer(path: str | None = None) -> BpeModel:
    """Load a tokenizer JSON file, defaulting to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``."""
    return BpeModel.load(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )


def count_words(docs: DataFrame, model: BpeModel, text_col: str = "text") -> DataFrame:
    """Return each normalised ``word`` in the corpus, as bytes, with its ``count``."""

    def count_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        chunks, chunk_indexes, _ = split_words(batch["text"], ascii_only=True)
        words, word_indexes, offsets = model.words_of(chunks)
        weights = np.repeat(
            np.bincount(chunk_indexes, minlength=len(chunks)), np.diff(offsets)
        )
        counts = np.bincount(word_indexes, weights, len(words)).astype(np.int64)
        yield pa.record_batch({"word": words, "count": counts})

    texts = docs.select(valid_text(text_col).alias("text"))
    counts = map_slices(
        texts, count_batch, "word binary, count long", slice_bytes=_SLICE_BYTES
    )
    return counts.groupBy("word").agg(F.sum("count").alias("count"))


def build_lexicon(
    docs: DataFrame, model: BpeModel, text_col: str = "text", size: int = LEXICON_WORDS
) -> Lexicon:
    """Build a lexicon of the ``size`` most frequent short words that occur more than once."""
    top_words = (
        count_words(docs, model, text_col)
        .filter((F.col("count") > 1) & (F.length("word") <= SHORT_WORD_BYTES))
        .orderBy(F.desc("count"), "word")
        .limit(size)
    )
    words = top_words.toArrow()["word"].combine_chunks()
    ids, offsets = (array.tolist() for array in model.merge(*get_byte_buffers(words)))
    encodings = (tuple(ids[start:end]) for start, end in pairwise(offsets))
    return Lexicon.compile(dict(zip(words.to_pylist(), encodings, strict=True)))


def encode(
    docs: DataFrame,
    model: BpeModel,
    text_col: str = "text",
    keep: Sequence[Column | str] = ("*",),
    lexicon: Lexicon | None = None,
) -> DataFrame:
    """Tokenize each text without truncation and return the ``keep`` columns plus ``token_ids``.

    Any existing ``token_ids`` column is replaced. Special tokens in the text are recognised, but
    none are added. If ``lexicon`` is omitted, it is built from ``docs``. Null and blank texts
    produce no ids, duplicate rows are preserved, and empty input returns no rows.
    """
    encoder = _make_encoder(docs, model, text_col, lexicon)
    text = valid_text(text_col)
    return add_columns(
        docs, text, lambda t: [encoder(t)], "token_ids binary", keep, _SLICE_BYTES
    )


def decode(
    df: DataFrame,
    model: BpeModel,
    ids_col: str = "token_ids",
    keep: Sequence[Column | str] = ("*",),
) -> DataFrame:
    """Decode token ids and return the ``keep`` columns plus ``decoded``.

    Any existing ``decoded`` column is replaced. As in the ``tokenizers`` library, vocabulary tokens
    (including special tokens) are joined verbatim with spaces, and unknown ids are skipped. Null
    ids decode to an empty string.
    """
    ids = F.coalesce(F.col(ids_col), F.lit(b""))
    return add_columns(
        df, ids, lambda batch: [decode_ids(batch, model)], "decoded string", keep
    )


def encode_and_decode(
    docs: DataFrame,
    model: BpeModel,
    text_col: str = "text",
    keep: Sequence[Column | str] = ("*",),
    lexicon: Lexicon | None = None,
) -> DataFrame:
    """Run ``encode`` and ``decode`` in one pass to avoid sending the ids back to Python."""
    encoder = _make_encoder(docs, model, text_col, lexicon)

    def round_trip(texts: pa.Array) -> list[pa.Array]:
        ids = encoder(texts)
        return [ids, decode_ids(ids, model)]

    added_schema = "token_ids binary, decoded string"
    return add_columns(docs, valid_text(text_col), round_trip, added_schema, keep)


def token_count(ids_col: str = "token_ids") -> Column:
    """Return the number of token ids in a packed binary value."""
    return (F.octet_length(ids_col) / ID_BYTES).cast("long")


def encode_texts(texts: pa.Array, model: BpeModel, lexicon: Lexicon) -> pa.Array:
    """Encode the distinct words in a slice, then gather their ids per chunk and per text."""
    chunks, chunk_indexes, text_offsets = split_words(texts, ascii_only=True)
    words, word_indexes, chunk_offsets = model.words_of(chunks)
    ids, offsets = take_rows(*_encode_words(words, model, lexicon), word_indexes)
    ids, offsets = take_rows(ids, offsets[chunk_offsets], chunk_indexes)
    return to_binary_array(ids.astype("<u4", copy=False), offsets[text_offsets])


def decode_ids(packed_ids: pa.Array, model: BpeModel) -> pa.Array:
    """Decode a slice of packed token ids into strings."""
    data, offsets = get_byte_buffers(packed_ids)
    if (offsets % ID_BYTES).any():
        raise ValueError(f"each token id must have {ID_BYTES} bytes")
    ids = data.view("<u4")
    offsets = offsets // ID_BYTES
    unknown_indexes = np.flatnonzero(ids >= len(model.tokens))
    offsets = pa.array(offsets - np.searchsorted(unknown_indexes, offsets), pa.int32())
    tokens = model.tokens.take(np.delete(ids, unknown_indexes))
    return pc.binary_join(pa.ListArray.from_arrays(offsets, tokens), " ")


def _make_encoder(
    docs: DataFrame, model: BpeModel, text_col: str, lexicon: Lexicon | None
) -> Callable[[pa.Array], pa.Array]:
    """Distribute the lexicon and return an encoder that memory-maps the executor's local copy."""
    lexicon = lexicon or build_lexicon(docs, model, text_col)
    filename = distribute_file(docs.sparkSession, "lexicon", lexicon.to_bytes())
    return lambda texts: encode_texts(
        texts, model, Lexicon.open(SparkFiles.get(filename))
    )


def _encode_words(
    words: pa.Array, model: BpeModel, lexicon: Lexicon
) -> tuple[np.ndarray, ...]:
    """Concatenate special-token, lexicon and BPE fallback ids, then gather each word's ids."""
    lexicon_ids, lexicon_offsets = lexicon.look_up(*get_byte_buffers(words))
    misses = np.flatnonzero(np.diff(lexicon_offsets) == 0)
    merged_ids, merged_offsets = model.merge(*get_byte_buffers(words.take(misses)))
    ids = np.concatenate(
        [np.uint32(list(model.special_ids.values())), lexicon_ids, merged_ids]
    )
    num_special = len(model.special_ids)
    offsets = np.concatenate([lexicon_offsets, len(lexicon_ids) + merged_offsets[1:]])
    offsets = np.concatenate([np.arange(num_special), num_special + offsets])

    row_indexes = num_special + np.arange(len(words))
    row_indexes[misses] = num_special + len(words) + np.arange(len(misses))
    special_indexes = pc.index_in(words, pa.array(list(model.special_ids), pa.binary()))
    return take_rows(
        ids, offsets, pc.coalesce(special_indexes, pa.array(row_indexes)).to_numpy()
    )
