"""Exact substring deduplication across a corpus, using sharded suffix arrays.

A window is a fixed-length byte substring of a single text.

1. Split each text into runs of windows that share an anchor (see ``anchors``). Windows whose anchor
   is unique in the corpus cannot be duplicates; the other runs are candidates (``suspects``).
2. Extract the bytes of each candidate run as a segment and deduplicate the segments, keeping the
   earliest. Anchors that still have too many segments are split using longer n-grams.
3. Shard the segments by anchor. Each shard's suffix and LCP arrays (see the ``suffix_array``
   module) group identical windows, which identifies the first occurrence of each (``originals``).
4. Remove the bytes of every candidate window that is not a first occurrence.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardledger.llm.anchors import find_anchored_runs
from cardledger.llm.arrays import (
    to_binary_array,
    get_byte_buffers,
    mix_hashes,
    lengths_to_offsets,
    offsets_to_row_indices,
    ranges,
    split_batch,
)
from cardledger.llm.columns import text_or_empty
from cardledger.llm.runtime import (
    prepare_python_workers,
    map_slices,
    save,
    unpack_struct,
)
from cardledger.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from cardledger.operators.keyed import broadcast_if_small, null_safe_join
from cardledger.session import parallelism

WINDOW_BYTES = 100
SEGMENTS_PER_ANCHOR = 2_048

_SHARD_BYTES = 2 << 20
_SEGMENTS_PER_BATCH = 10_000
_MAX_ID = 2**63 - 1
_DOCUMENT_KEY = ["doc", "version"]
_RUN_SCHEMA = "doc long, version long, start int, windows int"
_SEGMENT_SCHEMA = "doc long, version long, start int, anchor long, bytes binary"
_RESULT_SCHEMA = (
    "kept_bytes binary, removed_spans array<struct<start: long, end: long>>"
)


def remove_repeated_spans(
    docs_df: DataFrame,
    window_size: int = WINDOW_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: Sequence[Column | str] = ("*",),
    segments_per_anchor: int = SEGMENTS_PER_ANCHOR,
) -> DataFrame:
    """Return the ``keep`` columns with each text's ``kept_bytes`` and maximal ``removed_spans``.

    A byte is removed if it lies in a substring of ``window_size`` UTF-8 bytes that also occurs
    earlier: in a document with a smaller id, or at a lower offset in the same text. Span boundaries
    may split a multi-byte character. ``segments_per_anchor`` limits the shard size and does not
    affect the result.

    Null texts are treated as empty, and null ids sort last. Rows with the same id and text count as
    one document and get the same result; different texts with the same id are ordered by hash. The
    new columns replace ``keep`` columns of the same name. Empty input returns no rows.
    """
    if window_size < 1:
        raise ValueError("a window must have at least one byte")
    prepared_df = _prepare_documents(docs_df, id_col, text_col, keep)
    texts_df = prepared_df.drop("kept")
    gram_size = _initial_gram_size(window_size)

    candidates_df = save(
        _find_candidate_runs(texts_df, window_size, gram_size), "suspect-runs"
    )
    segments_df = _deduplicate_segments(
        _extract_segments(texts_df.join(candidates_df, _DOCUMENT_KEY), window_size)
    )
    segments_df = _split_skewed_anchors(
        segments_df, window_size, gram_size, segments_per_anchor
    )
    first_occurrences_df = save(
        _group_runs_by_document(
            _find_first_occurrences(segments_df, window_size), "originals"
        ),
        "original-runs",
    )
    annotated_df = prepared_df.join(
        candidates_df.join(first_occurrences_df, _DOCUMENT_KEY, "left"),
        _DOCUMENT_KEY,
        "left",
    )
    return _remove_duplicate_bytes(annotated_df.drop(*_DOCUMENT_KEY), window_size)


def _prepare_documents(
    docs_df: DataFrame, id_col: str, text_col: str, keep: Sequence[Column | str]
) -> DataFrame:
    """Project each row to ``doc``, ``version``, binary ``text`` and the passthrough struct ``kept``.

    ``version`` is a 64-bit hash that distinguishes texts with the same id. Unique ids get version
    0, which adds no shuffle overhead.
    """
    doc_id = F.coalesce(F.col(id_col).cast("long"), F.lit(_MAX_ID))
    text = text_or_empty(text_col).cast("binary")
    df = docs_df.select(doc_id, text, F.struct(*keep)).toDF("doc", "text", "kept")
    duplicate_ids_df = save(
        df.groupBy("doc").count().where(F.col("count") > 1), "repeated-ids"
    )
    df = null_safe_join(
        df,
        broadcast_if_small(duplicate_ids_df, duplicate_ids_df.count()),
        ["doc"],
        "left",
    )
    version = (
        F.when(F.isnotnull("count"), F.xxhash64("text")).otherwise(0).alias("version")
    )
    return df.select("doc", version, "text", "kept")


def _initial_gram_size(window_size: int) -> int:
    """Choose the initial n-gram size. Shorter n-grams give fewer runs but more false positives."""
    return (window_size + 2) // 3


def _next_gram_size(window_size: int, gram_size: int) -> int:
    return window_size - (window_size - gram_size) // 3


def _find_candidate_runs(
    texts_df: DataFrame, window_size: int, gram_size: int
) -> DataFrame:
    """Collect each document's candidate duplicate runs into a ``suspects`` column.

    Runs whose anchor repeats within a batch are already known to be candidates. Only the first is
    compared across batches; the rest are salted so a common passage does not become a hot key.
    """

    def find_runs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        runs = find_anchored_runs(batch["text"], window_size, gram_size)._asdict()
        is_duplicate = pd.Index(runs["anchor"]).duplicated()
        salt = is_duplicate * np.arange(len(is_duplicate), dtype=np.int32)
        yield _with_document_key(batch, runs.pop("text"), **runs, salt=salt)

    runs_df = map_slices(
        texts_df, find_runs, f"{_RUN_SCHEMA}, anchor long, hits int, salt int"
    )
    is_repeated = F.sum("hits").over(Window.partitionBy("anchor", "salt")) > 1
    candidates_df = runs_df.withColumn("recurs", is_repeated).where("recurs")
    return _group_runs_by_document(candidates_df, "suspects", "anchor")


def _group_runs_by_document(
    runs_df: DataFrame, output_col: str, *extra_fields: str
) -> DataFrame:
    run_set = F.collect_set(F.struct("start", "windows", *extra_fields))
    return runs_df.groupBy(*_DOCUMENT_KEY).agg(run_set.alias(output_col))


def _extract_segments(candidates_df: DataFrame, window_size: int) -> DataFrame:
    def extract_from_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        runs = pa.Table.from_struct_array(batch["suspects"].flatten())
        runs = runs.append_column("text", batch["suspects"].value_parent_indices())
        for chunk in runs.to_batches(_SEGMENTS_PER_BATCH):
            start, num_windows, anchor, row_idx = (
                column.to_numpy() for column in chunk.columns
            )
            segment_bytes = _extract_run_bytes(
                batch["text"], row_idx, start, num_windows + window_size - 1
            )
            yield _with_document_key(
                batch, row_idx, start=start, anchor=anchor, bytes=segment_bytes
            )

    return map_slices(candidates_df, extract_from_batch, _SEGMENT_SCHEMA)


def _deduplicate_segments(segments_df: DataFrame) -> DataFrame:
    """Keep the earliest copy of each segment. Map-side aggregation prevents hot keys."""
    earliest = F.min(F.struct(*_DOCUMENT_KEY, "start")).alias("earliest")
    deduplicated_df = segments_df.groupBy("anchor", "bytes").agg(earliest)
    return save(deduplicated_df.select("earliest.*", "anchor", "bytes"), "segments")


def _split_skewed_anchors(
    segments_df: DataFrame, window_size: int, gram_size: int, max_segments: int
) -> DataFrame:
    """Recursively split anchors with more than ``max_segments`` segments, using longer n-grams.

    Skew arises when a phrase appears in many different contexts. Recursion stops at the latest when
    the n-gram spans the whole window, as an anchor's windows are then identical and deduplicated.
    """
    if gram_size == window_size:
        return segments_df
    counts_df = segments_df.groupBy("anchor").count()
    skewed_anchors_df = save(
        counts_df.where(F.col("count") > max_segments).select("anchor"),
        "crowded-anchors",
    )
    if not (num_skewed := skewed_anchors_df.count()):
        return segments_df
    skewed_anchors_df, gram_size = broadcast_if_small(
        skewed_anchors_df, num_skewed
    ), _next_gram_size(window_size, gram_size)

    def reanchor_segments(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        parent_starts = batch["start"].to_numpy()
        parent_anchors = batch["anchor"].to_numpy()
        row_idx, start, num_windows, anchor, _ = find_anchored_runs(
            batch["bytes"], window_size, gram_size
        )
        yield _with_document_key(
            batch,
            row_idx,
            start=parent_starts[row_idx] + start,
            anchor=mix_hashes(parent_anchors[row_idx].view(np.uint64)).view(np.int64)
            + anchor,
            bytes=_extract_run_bytes(
                batch["bytes"], row_idx, start, num_windows + window_size - 1
            ),
        )

    skewed_segments_df = segments_df.join(skewed_anchors_df, "anchor", "left_semi")
    reanchored_df = _deduplicate_segments(
        map_slices(skewed_segments_df, reanchor_segments, _SEGMENT_SCHEMA, "bytes")
    )
    reanchored_df = _split_skewed_anchors(
        reanchored_df, window_size, gram_size, max_segments
    )
    return reanchored_df.unionByName(
        segments_df.join(skewed_anchors_df, "anchor", "left_anti")
    )


def _find_first_occurrences(segments_df: DataFrame, window_size: int) -> DataFrame:
    """Return the runs of windows that are the first occurrence of their content."""

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _find_first_occurrences_in_shard(shard, window_size)
            for shard in _iter_shards(batches)
        )

    partitioned_df = prepare_python_workers(segments_df).repartition(
        parallelism(segments_df.sparkSession), "anchor"
    )
    return partitioned_df.sortWithinPartitions("anchor").mapInArrow(
        process_partition, _RUN_SCHEMA
    )


def _iter_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield small shards from batches sorted by anchor, splitting only at anchor boundaries."""
    pending = []
    for batch in batches:
        for chunk in split_batch(batch, "bytes", _SHARD_BYTES):
            combined = pa.concat_batches([*pending, chunk])
            anchors = combined["anchor"].to_numpy()
            if split_idx := int(np.searchsorted(anchors, anchors[-1])):
                yield combined.slice(0, split_idx)
            pending = [combined.slice(split_idx)]
    yield from pending


def _find_first_occurrences_in_shard(
    shard: pa.RecordBatch, window_size: int
) -> pa.RecordBatch:
    offsets = get_byte_buffers(shard["bytes"])[1]
    candidate_idx = _filter_candidate_segments(shard, window_size)
    # The mask has one entry per window, plus a separator after each segment.
    mask_offsets = lengths_to_offsets(np.diff(offsets) - window_size + 2)
    is_first = np.ones(mask_offsets[-1], bool)
    is_first[mask_offsets[1:] - 1] = False
    segment_idx, start = _find_duplicate_windows(shard.take(candidate_idx), window_size)
    is_first[mask_offsets[candidate_idx[segment_idx]] + start] = False

    starts, ends = _mask_to_ranges(is_first)
    segment_idx = np.searchsorted(mask_offsets, starts, "right") - 1
    start = (
        shard["start"].to_numpy()[segment_idx] + starts - mask_offsets[segment_idx]
    ).astype(np.int32)
    return _with_document_key(
        shard, segment_idx, start=start, windows=(ends - starts).astype(np.int32)
    )


def _filter_candidate_segments(shard: pa.RecordBatch, window_size: int) -> np.ndarray:
    """Return the indices of segments that remain candidates when anchored on longer n-grams."""
    runs = find_anchored_runs(
        shard["bytes"],
        window_size,
        _next_gram_size(window_size, _initial_gram_size(window_size)),
    )
    return np.flatnonzero(np.bincount(runs.text[runs.hits > 1]))


def _find_duplicate_windows(
    shard: pa.RecordBatch, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the segment index and in-segment offset of each window seen earlier in the shard."""
    (data, offsets), num_segments = get_byte_buffers(shard["bytes"]), len(shard)
    # End each segment with a unique sentinel (0 for the last) so matches cannot cross segments.
    text = np.insert(
        data.astype(np.int64) + num_segments, offsets[1:], np.arange(num_segments)[::-1]
    )
    offsets = offsets + np.arange(num_segments + 1)
    suffix_array = build_suffix_array(text)
    matches_previous = (
        compute_permuted_lcp(text, suffix_array)[suffix_array] >= window_size
    )
    has_duplicate = matches_previous | np.roll(matches_previous, -1)
    suffixes = suffix_array[has_duplicate]
    matches_previous = matches_previous[has_duplicate]

    segment_idx = offsets_to_row_indices(offsets)[suffixes]
    start = suffixes - offsets[segment_idx]
    doc_id, version, segment_start = (
        shard[name].to_numpy()[segment_idx] for name in (*_DOCUMENT_KEY, "start")
    )
    duplicate_idx = np.lexsort(
        (segment_start + start, version, doc_id, np.cumsum(~matches_previous))
    )[matches_previous]
    return segment_idx[duplicate_idx], start[duplicate_idx]


def _remove_duplicate_bytes(annotated_df: DataFrame, window_size: int) -> DataFrame:
    def remove_from_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        data, offsets = get_byte_buffers(batch["text"])
        # Add a separator after each text so ranges cannot extend into the next one.
        mask_offsets = offsets + np.arange(len(offsets))
        is_candidate, is_first = (
            _build_window_mask(batch[name], mask_offsets)
            for name in ("suspects", "originals")
        )
        starts, ends = _mask_to_ranges(is_candidate & ~is_first)
        is_removed = _ranges_to_mask(starts, ends + window_size - 1, mask_offsets[-1])

        starts, ends = _mask_to_ranges(is_removed)
        span_offsets = np.searchsorted(starts, mask_offsets)
        text_starts = mask_offsets[offsets_to_row_indices(span_offsets)]
        spans = pa.StructArray.from_arrays(
            [starts - text_starts, ends - text_starts], ["start", "end"]
        )
        kept_bytes = data[~np.delete(is_removed, mask_offsets[1:] - 1)]
        yield pa.record_batch(
            {
                "kept": batch["kept"],
                "kept_bytes": to_binary_array(
                    kept_bytes,
                    offsets - lengths_to_offsets(ends - starts)[span_offsets],
                ),
                "removed_spans": pa.ListArray.from_arrays(
                    span_offsets.astype(np.int32), spans
                ),
            }
        )

    added_fields = StructType.fromDDL(_RESULT_SCHEMA)
    schema = StructType([annotated_df.schema["kept"], *added_fields])
    return unpack_struct(
        map_slices(annotated_df, remove_from_batch, schema), "kept", added_fields.names
    )


def _build_window_mask(
    runs_per_doc: pa.ListArray, mask_offsets: np.ndarray
) -> np.ndarray:
    runs = runs_per_doc.flatten()
    starts = (
        mask_offsets[runs_per_doc.value_parent_indices().to_numpy()]
        + runs.field("start").to_numpy()
    )
    return _ranges_to_mask(
        starts, starts + runs.field("windows").to_numpy(), mask_offsets[-1]
    )


def _ranges_to_mask(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Return a boolean mask of size ``length`` that is true inside any of the ranges."""
    boundaries = np.concatenate([[0], starts, ends, [length]])
    deltas = np.repeat([0, 1, -1, 0], [1, len(starts), len(ends), 1])
    order = np.argsort(boundaries, kind="stable")
    return np.repeat(np.cumsum(deltas[order])[:-1] > 0, np.diff(boundaries[order]))


def _mask_to_ranges(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the maximal ranges where ``mask`` is true."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def _extract_run_bytes(
    texts: pa.Array, row_idx: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    data, offsets = get_byte_buffers(texts)
    return to_binary_array(
        data[ranges(offsets[row_idx] + starts, lengths)], lengths_to_offsets(lengths)
    )


def _with_document_key(
    batch: pa.RecordBatch, rows: np.ndarray, **columns
) -> pa.RecordBatch:
    return pa.record_batch(
        {name: batch[name].take(rows) for name in _DOCUMENT_KEY} | columns
    )
