"""Compact the small files that frequent batches write to a store into fewer, larger files."""

import math
from collections import defaultdict
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.operators.keyed import first_per_key
from cardledger.session import parallelism
from cardledger.sources.store import REVISION_COL, Change, Snapshot, Store

TARGET_FILE_BYTES = 128 * 1024 * 1024
MAX_PARTS = 32


def compact_dataset(
    write_txn: Change, name: str, target_bytes: int = TARGET_FILE_BYTES
) -> int:
    """Stage a dataset's compaction in ``write_txn`` and return the number of affected partitions.

    A partition that fits in one file is written by one task. A larger one is range-partitioned by
    its sort columns, so a lookup can still skip all but one of its files.
    """
    layout = write_txn.layout(name)
    partitions = defaultdict(dict)
    for part, num_files, size in _get_part_sizes(write_txn, name):
        partitions[part.rpartition("/")[2] if layout.partition_by else ""][part] = (
            num_files,
            size,
        )
    plans = [
        plan
        for sizes in partitions.values()
        if (plan := _plan_compaction(sizes, target_bytes))
    ]

    def read_parts(parts: list[str]) -> DataFrame:
        df = write_txn.read(name, parts=parts)
        return (
            first_per_key(df, layout.keys, [F.desc(REVISION_COL)])
            if layout.keys
            else df
        )

    def repartition(df: DataFrame, num_files: int) -> DataFrame:
        repartition_fn = df.repartitionByRange if layout.sort_by else df.repartition
        return repartition_fn(num_files, *layout.sort_by)

    compacted = [
        repartition(read_parts(parts), num_files)
        for parts, num_files in plans
        if num_files > 1
    ]
    if small_parts := [
        part for parts, num_files in plans if num_files == 1 for part in parts
    ]:
        repartition_args = (parallelism(write_txn.store.spark), layout.partition_by)
        compacted.append(
            read_parts(small_parts).repartition(
                *repartition_args if layout.partition_by else [1]
            )
        )
    if plans:
        write_txn.write(name, reduce(DataFrame.unionByName, compacted), layout)
        write_txn.drop(part for parts, _ in plans for part in parts)
    return len(plans)


def prepare_tidying(
    store: Store, target_bytes: int = TARGET_FILE_BYTES
) -> Change | None:
    """Stage compaction of all datasets without blocking writers; return None if not needed."""
    write_txn = store.begin()
    num_compacted = sum(
        compact_dataset(write_txn, name, target_bytes) for name in write_txn.names()
    )
    return write_txn if num_compacted else None


def compact_store(store: Store, target_bytes: int = TARGET_FILE_BYTES) -> None:
    """Compact all datasets in one atomic commit, so an interruption causes no data loss."""
    if write_txn := prepare_tidying(store, target_bytes):
        write_txn.commit()


def find_unreferenced_folders(store: Store) -> list[str]:
    """List folders not referenced by the latest snapshot: replaced, orphaned or being written.

    They are safe to delete only when no job is writing or reading an older snapshot.
    """
    snapshot, folder = store.snapshot(), store.folder
    referenced = {part for name in snapshot.names() for part in snapshot.parts(name)}
    candidates = []
    for name in snapshot.names():
        partition_col = snapshot.layout(name).partition_by
        for load_dir in (f"{name}/{entry}" for entry in folder.names(name)):
            subdirs = (
                [f"{load_dir}/{p}" for p in folder.names(load_dir)]
                if partition_col
                else []
            )
            candidates += subdirs if referenced.intersection(subdirs) else [load_dir]
    return [folder.path(part) for part in candidates if part not in referenced]


def _get_part_sizes(snapshot: Snapshot, name: str) -> list[tuple[str, int, int]]:
    """Return each part's file count and total bytes, using Spark to list many parts in parallel."""
    paths = [snapshot.store.folder.path(part) for part in snapshot.parts(name)]
    if not paths:
        return []
    files = snapshot.store.spark.read.load(paths, "binaryFile")
    part = F.concat(F.lit(name), F.regexp_extract("path", r".*(/load=.*)/", 1))
    return files.groupBy(part).agg(F.count("*"), F.sum("length")).collect()


def _plan_compaction(
    sizes: Mapping[str, tuple[int, int]], target_bytes: int
) -> tuple[list[str], int] | None:
    """Return a partition's parts to compact and the target file count, or None if not needed.

    Parts with large enough files are skipped, so a few late rows do not rewrite a huge partition.
    Above ``MAX_PARTS`` parts, only the largest ``MAX_PARTS // 2`` may remain, keeping commits short.
    """
    file_counts, part_bytes = (
        {part: stats[i] for part, stats in sizes.items()} for i in range(2)
    )
    selected = sorted(sizes, key=part_bytes.get)
    if sum(part_bytes.values()) >= target_bytes:
        skippable = (
            selected[-MAX_PARTS // 2 :] if len(selected) > MAX_PARTS else selected
        )
        skipped = {
            part
            for part in skippable
            if part_bytes[part] >= file_counts[part] * target_bytes / 2
        }
        selected = [part for part in selected if part not in skipped]
    num_input_files = sum(map(file_counts.get, selected))
    num_output_files = min(
        num_input_files, math.ceil(sum(map(part_bytes.get, selected)) / target_bytes)
    )
    return (
        (selected, num_output_files)
        if len(selected) > 1 or num_output_files < num_input_files
        else None
    )
