"""Pre-tokenization and merge rules for a byte-level BPE tokenizer with an end-of-word suffix."""

import heapq
import json
import re
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from cardledger.llm.arrays import (
    to_binary_array,
    get_byte_buffers,
    lengths_to_offsets,
    ranges,
)

SHORT_WORD_BYTES = 48

# Supported normaliser and pre-tokenizer settings, as they appear in the tokenizer JSON.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}

# Printable ASCII except the apostrophe, plus Latin letters that lowercase to a single character.
_PLAIN_CHUNK = "^[!-&(-~À-ÖØ-öø-įı-ſ]*$"
_LETTER, _DIGIT, _SIGN = range(3)
_PLAIN_BYTE_CLASSES = np.uint8(
    [
        (
            _LETTER
            if byte > 127 or chr(byte).isalpha()
            else _DIGIT if chr(byte).isdigit() else _SIGN
        )
        for byte in range(256)
    ]
)


@dataclass(frozen=True, eq=False, repr=False)
class BpeModel:
    """A BPE vocabulary and its merge rules. Each pair of token ids is packed into one integer."""

    tokens: pa.Array
    special_ids: dict[str, int]
    byte_ids: np.ndarray  # 256 word-internal byte ids, then 256 end-of-word byte ids
    merge_pairs: pd.Index  # ordered by merge rank
    merged_ids: np.ndarray
    text_rules: str

    @classmethod
    def load(cls, path: str) -> Self:
        """Load a lowercasing, byte-level tokenizer with an end-of-word suffix from a JSON file."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        added_tokens = config["added_tokens"]
        if not _is_supported(config):
            raise ValueError(
                f"{path} is not a lower-casing BPE tokenizer with word ends"
            )
        special_ids = {token["content"]: token["id"] for token in added_tokens}
        ids = model["vocab"] | special_ids
        suffixes = ("", model["end_of_word_suffix"])
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        empty_vocab = {"model": model | {"vocab": {}, "merges": []}, "added_tokens": []}
        return cls(
            pa.array(sorted(ids, key=ids.get)),
            special_ids,
            np.int64(
                [
                    ids[char + suffix]
                    for suffix in suffixes
                    for char in _build_byte_symbols()
                ]
            ),
            pd.Index(
                np.int64([ids[left] << 32 | ids[right] for left, right in merges])
            ),
            np.int64([ids[left + right] for left, right in merges]),
            json.dumps(config | empty_vocab),
        )

    def words_of(self, chunks: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Split chunks containing no ASCII whitespace into normalised words and special tokens.

        Return the distinct words as bytes, the dictionary index of each occurrence, and the chunk
        offsets. Plain Latin chunks take a vectorised fast path. Splitting other chunks depends on
        the Unicode version, so they use the tokenizer's own normaliser and pre-tokenizer.
        """
        is_plain = np.array(pc.match_substring_regex(chunks, _PLAIN_CHUNK))
        for special_token in self.special_ids:
            is_plain &= ~np.array(pc.match_substring(chunks, special_token))
        fallback = [
            self._split_by_rules(chunk)
            for chunk in chunks.filter(~is_plain).to_pylist()
        ]
        splits = [
            _split_plain(chunks.filter(is_plain)),
            pa.array(fallback, pa.list_(pa.binary())),
        ]
        order = (
            np.where(is_plain, is_plain.cumsum(), is_plain.sum() + (~is_plain).cumsum())
            - 1
        )
        splits = pa.concat_arrays(splits).take(order)
        words = splits.flatten().dictionary_encode()
        return words.dictionary, words.indices.to_numpy(), splits.offsets.to_numpy()

    def merge(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode a batch of words by repeatedly merging each word's leftmost lowest-rank pair."""
        codes = data.astype(np.int32)
        lengths = np.diff(offsets)
        codes[offsets[1:] - 1] += 256
        symbols = self.byte_ids[codes]
        is_short = lengths <= SHORT_WORD_BYTES
        self._merge_side_by_side(symbols, offsets[:-1][is_short], lengths[is_short])
        for word_index in np.flatnonzero(~is_short):
            self._merge_with_heap(
                symbols[offsets[word_index] : offsets[word_index + 1]]
            )
        token_indexes = np.flatnonzero(symbols >= 0)
        return symbols[token_indexes].astype(np.uint32), np.searchsorted(
            token_indexes, offsets
        )

    def _merge_side_by_side(
        self, out: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Apply one merge per active word per step, setting consumed symbols to -1 in ``out``."""
        indexes = ranges(starts, lengths)
        # No merge rule starts with an end-of-word symbol, so pairs spanning two words have no rank.
        ranks = self._ranks(out[indexes], np.roll(out[indexes], -1))
        while len(lengths):
            ranked_pairs = ranks << 32 | np.arange(len(ranks))
            best_pairs = np.minimum.reduceat(
                ranked_pairs, lengths_to_offsets(lengths)[:-1]
            )
            is_active = best_pairs >> 32 < len(self.merged_ids)
            merge_pos = best_pairs[is_active] & 0xFFFFFFFF
            merged = out[indexes[merge_pos]] = self.merged_ids[ranks[merge_pos]]
            ranks[merge_pos - 1] = self._ranks(out[indexes[merge_pos - 1]], merged)
            ranks[merge_pos] = self._ranks(
                merged, out[indexes.take(merge_pos + 2, mode="clip")]
            )
            keep_mask = np.repeat(is_active, lengths)
            out[indexes[merge_pos + 1]], keep_mask[merge_pos + 1] = -1, False
            indexes = indexes[keep_mask]
            ranks = ranks[keep_mask]
            lengths = lengths[is_active] - 1

    def _merge_with_heap(self, out: np.ndarray) -> None:
        """Merge one long word in place in O(n log n) time, setting consumed symbols to -1."""
        symbols, heap = [*out.tolist(), -1], []
        next_pos = list(range(1, len(symbols)))
        prev_pos = list(range(-1, len(symbols)))

        def get_pair_rank(left: int) -> int | None:
            return self._rank_of.get(symbols[left] << 32 | symbols[next_pos[left]])

        def push_pairs(*positions: int) -> None:
            for left in positions:
                if left >= 0 and (rank := get_pair_rank(left)) is not None:
                    heapq.heappush(heap, (rank, left))

        push_pairs(*range(len(out)))
        while heap:
            rank, left = heapq.heappop(heap)
            if get_pair_rank(left) == rank:
                right = next_pos[left]
                symbols[left], symbols[right] = int(self.merged_ids[rank]), -1
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                push_pairs(prev_pos[left], left)
        out[:] = symbols[:-1]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self.merge_pairs.get_indexer(left << 32 | right)
        return np.where(ranks < 0, len(self.merged_ids), ranks)

    def _split_by_rules(self, chunk: str) -> list[bytes]:
        rules, words = self._rules, []
        for part in self._special_pattern.split(chunk):
            if part in self.special_ids:
                words.append(part)
            else:
                text = rules.normalizer.normalize_str(part)
                words += (
                    text[a:b]
                    for _, (a, b) in rules.pre_tokenizer.pre_tokenize_str(text)
                )
        return [word.encode() for word in words]

    @cached_property
    def _rank_of(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self.merge_pairs.tolist())}

    @cached_property
    def _rules(self) -> Tokenizer:
        return Tokenizer.from_str(self.text_rules)

    @cached_property
    def _special_pattern(self) -> re.Pattern:
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        return re.compile(f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})")


def _is_supported(config: dict) -> bool:
    pre_tokenizers = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    match_options = ("single_word", "lstrip", "rstrip", "normalized")
    return bool(
        config["model"].get("end_of_word_suffix")
        and not config["model"].get("ignore_merges")
        and (config["normalizer"] or {}).get("normalizers") == _NORMALIZERS
        and [step.get("pattern") for step in pre_tokenizers] == [_WORD_PATTERN, None]
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in match_options
        )
    )


def _build_byte_symbols() -> list[str]:
    """Map each byte to its vocabulary symbol: itself if visible, else a code point from U+0100."""
    substitutes = map(chr, range(256, 512))
    return [
        c if c.isprintable() and c != " " else next(substitutes)
        for c in map(chr, range(256))
    ]


def _split_plain(chunks: pa.Array) -> pa.ListArray:
    """Lowercase plain chunks and split them into letter runs, punctuation runs or single digits."""
    data, offsets = get_byte_buffers(pc.utf8_lower(chunks))
    classes = _PLAIN_BYTE_CLASSES[data]
    is_start = np.ones(len(data) + 1, bool)
    is_start[1:-1] = (classes[1:] != classes[:-1]) | (classes[1:] == _DIGIT)
    is_start[offsets] = True
    starts = np.flatnonzero(is_start)
    chunk_offsets = is_start.cumsum(dtype=np.int32)[offsets] - 1
    return pa.ListArray.from_arrays(chunk_offsets, to_binary_array(data, starts))
