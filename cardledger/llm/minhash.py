"""Word n-gram hashing, MinHash LSH banding and exact set overlaps for the texts in one task."""

import math
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cardledger.llm.arrays import (
    hash_strings,
    mix_hashes,
    lengths_to_offsets,
    offsets_to_row_indices,
    ranges,
    split_words,
)

MAX_HASHES = 192

_SEED = 20_240_229
_COLUMNS_PER_PRODUCT = 4_096


class Banding(NamedTuple):
    """LSH parameters: texts are candidates if all ``rows`` hashes match in any of the ``bands``."""

    bands: int
    rows: int

    @classmethod
    def for_recall(
        cls, threshold: float, recall: float, max_hashes: int = MAX_HASHES
    ) -> Self:
        """Return the most selective banding that achieves ``recall`` at ``threshold``.

        Stays within ``max_hashes`` if possible, and otherwise uses enough single-row bands.
        """
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError(
                "the threshold must lie in (0, 1] and the recall in (0, 1)"
            )
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall_at(threshold) >= recall:
                    return cls(bands, rows)
        return cls(math.ceil(math.log(1 - recall, 1 - threshold)), 1)

    def recall_at(self, similarity: float) -> float:
        """Return the probability that two texts with this Jaccard similarity become candidates."""
        return 1 - (1 - similarity**self.rows) ** self.bands


def hash_shingles(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each lower-cased word ``n``-gram, and the per-text offsets.

    Words are split on whitespace. A text with fewer than ``n`` words, or none, yields one n-gram.
    """
    words, indexes, offsets = split_words(texts)
    lengths = np.diff(offsets)
    starts = offsets[:-1] + n * np.arange(len(texts))
    padded = np.zeros(offsets[-1] + n * len(texts), np.uint64)
    padded[ranges(starts, lengths)] = hash_strings(pc.utf8_lower(words))[indexes]
    hashes = padded
    for step in range(1, n):
        hashes = mix_hashes(hashes[:-1]) + padded[step:]
    counts = np.maximum(lengths - n + 1, 1)
    return hashes[ranges(starts, counts)], lengths_to_offsets(counts)


def compute_band_hashes(
    hashes: np.ndarray, offsets: np.ndarray, banding: Banding
) -> np.ndarray:
    """Return one hash per text and band, combining the band index with its MinHash values."""
    multipliers = (
        np.random.default_rng(_SEED).integers(1 << 32, size=banding, dtype=np.uint32)
        | 1
    )
    hashes32 = mix_hashes(hashes).astype(np.uint32)
    permuted, bands = np.empty_like(hashes32), []
    for band_index, row_multipliers in enumerate(multipliers):
        band = np.full(len(offsets) - 1, band_index + 1, np.uint64)
        for multiplier in row_multipliers:
            np.multiply(hashes32, multiplier, out=permuted)
            band = mix_hashes(band) + np.minimum.reduceat(permuted, offsets[:-1])
        bands.append(band)
    return np.column_stack(bands).view(np.int64)


def compute_overlap_matrices(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairwise intersection and union sizes of the texts' n-gram sets."""
    order = np.argsort(hashes, kind="stable")
    num_texts = len(offsets) - 1
    hashes = hashes[order]
    text_indices = offsets_to_row_indices(offsets)[order]
    is_first = np.append(True, hashes[1:] != hashes[:-1])
    is_distinct = is_first | np.append(True, text_indices[1:] != text_indices[:-1])
    text_indices = text_indices[is_distinct]
    is_first = is_first[is_distinct]
    sizes = np.bincount(text_indices, minlength=num_texts)

    # Each shared n-gram is a column of a binary incidence matrix, which is multiplied in chunks.
    is_shared = ~(is_first & np.roll(is_first, -1))
    text_indices = text_indices[is_shared]
    columns = np.cumsum(is_first[is_shared]) - 1
    intersection = np.zeros((num_texts, num_texts), np.int64)
    num_cols = columns.max(initial=-1) + 1
    for start in range(0, num_cols, _COLUMNS_PER_PRODUCT):
        chunk = slice(*np.searchsorted(columns, [start, start + _COLUMNS_PER_PRODUCT]))
        matrix = np.zeros(
            (num_texts, min(_COLUMNS_PER_PRODUCT, num_cols - start)), np.float32
        )
        matrix[text_indices[chunk], columns[chunk] - start] = 1
        intersection += (matrix @ matrix.T).astype(np.int64)
    np.fill_diagonal(intersection, sizes)
    return intersection, sizes[:, None] + sizes - intersection
