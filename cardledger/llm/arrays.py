"""Task-local helpers for ragged arrays, stored as a flat values array plus row offsets."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def get_byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and value offsets for a string or binary array without nulls."""
    is_large = pa.types.is_large_string(values.type) or pa.types.is_large_binary(
        values.type
    )
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64 if is_large else np.int32)
    offsets = offsets[values.offset : values.offset + len(values) + 1].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the bytes of each ``values[offsets[i] : offsets[i + 1]]``."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def take_rows(
    values: np.ndarray, offsets: np.ndarray, row_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rows at ``row_indices``, in that order, as a new ragged array."""
    lengths = np.diff(offsets)[row_indices]
    return values[ranges(offsets[row_indices], lengths)], lengths_to_offsets(lengths)


def split_batch(
    batch: pa.RecordBatch, column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch evenly at row boundaries, with about ``target_bytes`` of ``column`` per part."""
    offsets = get_byte_buffers(batch[column])[1]
    num_parts = max(1, round(offsets[-1] / target_bytes))
    split_points = np.searchsorted(
        offsets, np.arange(num_parts) * offsets[-1] // num_parts
    )
    for start, end in pairwise(np.unique([*split_points, len(batch)])):
        yield batch.slice(start, end - start)


def split_words(
    texts: pa.Array, ascii_only: bool = False
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts on whitespace and return the vocabulary, word ids and per-text offsets."""
    word_lists = (
        pc.ascii_split_whitespace if ascii_only else pc.utf8_split_whitespace
    )(texts)
    encoded = word_lists.flatten().dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    offsets = word_lists.offsets.to_numpy().astype(np.int64)
    # Drop the empty words produced by leading or trailing whitespace.
    empty_indices = np.flatnonzero(word_ids == pc.index(encoded.dictionary, "").as_py())
    return (
        encoded.dictionary,
        np.delete(word_ids, empty_indices),
        offsets - np.searchsorted(empty_indices, offsets),
    )


def hash_strings(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    as_bytes = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, as_bytes), np.uint64, len(values))


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix 64-bit hashes bijectively, so that ``mix_hashes(a) + b`` is order-sensitive."""
    mixed = hashes * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    return mixed
