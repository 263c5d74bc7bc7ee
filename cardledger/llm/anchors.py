"""Assign a content-defined anchor to each sliding window of bytes.

The anchor is the minimum hash of the window's n-grams (Schleimer, Wilkerson and Aiken, "Winnowing",
2003). Identical windows share an anchor, and adjacent windows usually do. Each text therefore
splits into a small number of runs, which can be sharded while keeping identical windows colocated.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cardledger.llm.arrays import get_byte_buffers, mix_hashes, ranges

_WINDOWS_PER_STEP = 1 << 17
_MAX_RUN_LENGTH = 256


class Runs(NamedTuple):
    """Runs of ``windows`` consecutive windows, from offset ``start`` in the text at index ``text``.

    ``hits`` counts the anchor's occurrences across all texts. If 1, the run's windows are unique.
    """

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    hits: np.ndarray


_EMPTY_RUNS = Runs(np.int64([]), np.int32([]), np.int32([]), np.int64([]), np.int32([]))


def find_anchored_runs(texts: pa.Array, window_size: int, ngram_size: int) -> Runs:
    """Group consecutive windows by anchor, so that each window belongs to exactly one run."""
    batches = [
        _EMPTY_RUNS,
        *_iter_run_batches(*get_byte_buffers(texts), window_size, ngram_size),
    ]
    runs = Runs(*map(np.concatenate, zip(*batches, strict=True)))
    anchor_ids = pa.array(runs.anchor).dictionary_encode().indices.to_numpy()
    return runs._replace(
        hits=np.bincount(anchor_ids, runs.hits).astype(np.int32)[anchor_ids]
    )


def _iter_run_batches(
    data: np.ndarray, offsets: np.ndarray, window_size: int, ngram_size: int
) -> Iterator[Runs]:
    """Yield runs in bounded batches, with ``hits`` counted per run rather than globally."""
    boundaries = np.union1d(
        offsets, np.maximum(offsets[:-1], offsets[1:] - window_size + 1)
    )
    for batch_start in range(0, len(data) - window_size + 1, _WINDOWS_PER_STEP):
        batch = data[
            batch_start : batch_start + _WINDOWS_PER_STEP + window_size - 1
        ].astype(np.uint64)
        ngram_hashes = mix_hashes(
            _sliding_reduce(
                batch, ngram_size, lambda left, right: mix_hashes(left) + right
            )
        )
        anchors = _sliding_reduce(
            ngram_hashes, window_size - ngram_size + 1, np.minimum
        )

        is_start = np.append(True, anchors[1:] != anchors[:-1])
        is_hit = is_start | (ngram_hashes[window_size - ngram_size :] == anchors)
        in_batch = slice(
            *np.searchsorted(boundaries, [batch_start, batch_start + len(anchors)])
        )
        is_start[boundaries[in_batch] - batch_start] = True
        starts = _split_long_runs(np.flatnonzero(is_start), len(anchors))
        is_hit[starts] = True

        text_indices = np.searchsorted(offsets, batch_start + starts, "right") - 1
        columns = (
            text_indices,
            (batch_start + starts - offsets[text_indices]).astype(np.int32),
            np.diff(starts, append=len(anchors)).astype(np.int32),
            anchors[starts].view(np.int64),
            np.add.reduceat(is_hit, starts, dtype=np.int32),
        )
        within_one_text = (
            batch_start + starts + window_size <= offsets[text_indices + 1]
        )
        yield Runs(*(column[within_one_text] for column in columns))


def _sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by repeatedly doubling the covered width."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _split_long_runs(starts: np.ndarray, end: int) -> np.ndarray:
    """Split runs over ``_MAX_RUN_LENGTH``, since periodic text can keep one anchor indefinitely."""
    num_parts = -(-np.diff(starts, append=end) // _MAX_RUN_LENGTH)
    return np.repeat(starts, num_parts) + _MAX_RUN_LENGTH * ranges(
        np.zeros_like(num_parts), num_parts
    )
