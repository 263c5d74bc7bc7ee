"""Suffix array and longest common prefix (LCP) construction for a single shard.

Induced sorting (SA-IS) follows Nong, Zhang and Chan, "Linear suffix array construction by almost
pure induced-sorting" (2009). The LCP computation follows Kaerkkaeinen, Manzini and Puglisi,
"Permuted longest-common-prefix array" (2009). The input text must be an integer array terminated
by a unique 0 sentinel.
"""

import numpy as np

from cardledger.llm.arrays import lengths_to_offsets, ranges


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order."""
    if len(text) < 2:
        return np.arange(len(text))
    # Downcast so that symbols of up to 16 bits are bucketed with radix sort.
    is_s_type = _classify_suffixes(text)
    text = text.astype(np.min_scalar_type(text.max()))
    is_lms = is_s_type & ~np.roll(is_s_type, 1)
    lms_positions = np.flatnonzero(is_lms)

    # Induced sorting orders the leftmost S-type (LMS) substrings regardless of the seed order.
    suffix_array = _induced_sort(text, is_s_type, lms_positions)
    sorted_lms = suffix_array[is_lms[suffix_array]]
    lms_names = _name_lms_substrings(
        text, lms_positions, np.cumsum(is_lms)[sorted_lms] - 1
    )
    if lms_names.max() + 1 < len(lms_names):
        sorted_lms = lms_positions[build_suffix_array(lms_names)]
    return _induced_sort(text, is_s_type, sorted_lms)


def compute_permuted_lcp(text: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix and its suffix array predecessor, in text order.

    If the same symbol precedes both suffixes, the value is the previous position's minus one.
    Only the remaining (irreducible) values need comparisons, which are vectorised.
    """
    predecessors = np.empty_like(suffix_array)
    match_ends = np.zeros_like(suffix_array)
    predecessors[suffix_array], match_ends[-1:] = (
        np.roll(suffix_array, 1),
        len(text) - 1,
    )
    starts = np.flatnonzero(np.roll(text, 1) != text[predecessors - 1])
    prev_starts, lcp = predecessors[starts], 0
    while len(starts):
        match_ends[starts] = starts + lcp
        matching = np.flatnonzero(text[lcp:][starts] == text[lcp:][prev_starts])
        starts = starts[matching]
        prev_starts = prev_starts[matching]
        lcp = lcp + 1
    return np.maximum.accumulate(match_ends) - np.arange(len(text))


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes, i.e. those smaller than the next suffix.

    A run of equal symbols takes the type of its last position.
    """
    diffs = np.diff(text, append=1)
    run_ends = np.flatnonzero(diffs)
    return np.repeat(diffs[run_ends] > 0, np.diff(run_ends, prepend=-1))


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Place the seeds at their bucket tails, then induce the L-type and S-type suffixes in turn."""
    bucket_offsets = lengths_to_offsets(np.bincount(text))
    suffix_array = np.zeros(len(text), np.int64)
    heads = bucket_offsets[:-1]
    tails = len(text) - bucket_offsets[1:]
    _append_to_buckets(suffix_array[::-1], tails.copy(), seeds[::-1], text)
    _induce_pass(suffix_array, heads, ~is_s_type, text)
    _induce_pass(suffix_array[::-1], tails, is_s_type & (text > 0), text)
    return suffix_array


def _induce_pass(
    suffix_array: np.ndarray, heads: np.ndarray, is_target: np.ndarray, text: np.ndarray
) -> None:
    """Scan ``suffix_array`` and bucket each suffix's left neighbour if ``is_target`` selects it.

    All slots before the first unfilled one are final, so they are processed as one batch.
    An empty slot reads as suffix 0, whose left neighbour is never a target.
    """
    unfilled = bytearray(len(text)) + b"\1"
    is_unfilled = np.frombuffer(unfilled, bool)
    has_target_neighbour = np.roll(is_target, 1)
    is_unfilled[ranges(heads, np.bincount(text[is_target], minlength=len(heads)))] = (
        True
    )
    start = 0
    while start < len(text):
        batch = suffix_array[start : unfilled.find(1, start)]
        neighbours = batch.compress(has_target_neighbour[batch]) - 1
        is_unfilled[_append_to_buckets(suffix_array, heads, neighbours, text)] = False
        start += len(batch)


def _append_to_buckets(
    suffix_array: np.ndarray, heads: np.ndarray, suffixes: np.ndarray, text: np.ndarray
) -> np.ndarray:
    """Append suffixes to their buckets in order, advance ``heads`` and return the slots written."""
    suffixes = suffixes[text[suffixes].argsort(kind="stable")]
    symbols = text[suffixes].astype(np.int64)
    positions = np.arange(len(suffixes))
    run_starts = positions.copy()
    run_starts[1:] *= symbols[1:] != symbols[:-1]
    slots = heads[symbols] + positions - np.maximum.accumulate(run_starts)
    suffix_array[slots] = suffixes
    np.add.at(heads, symbols, 1)
    return slots


def _name_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Name each LMS substring by its dense rank, given the substrings' sort ``order``."""
    starts = lms_positions[order]
    lengths = (np.diff(lms_positions, append=lms_positions[-1]) + 1)[order]
    same_length = np.flatnonzero(lengths[1:] == lengths[:-1])
    current, following = (
        text[ranges(starts[idx], lengths[idx])]
        for idx in (same_length, same_length + 1)
    )
    is_new = np.ones(len(order), bool)
    is_new[same_length + 1] = np.logical_or.reduceat(
        current != following, lengths_to_offsets(lengths[same_length])[:-1]
    )
    lms_names = np.empty(len(order), np.int64)
    lms_names[order] = np.cumsum(is_new) - 1
    return lms_names
