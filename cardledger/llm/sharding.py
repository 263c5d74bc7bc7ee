"""Assign documents to shards balanced by bytes, tokens and rows, using vector bin packing.

Identical texts form a group. In descending size order, each group is assigned to the shard whose
remaining capacity has the highest dot product with the group's (bytes, tokens, rows), among shards
with enough free bytes (Panigrahy et al., "Heuristics for vector bin packing", 2011).

The few large groups are assigned first. The rest are hash-partitioned into buckets (``lot``), and
each bucket is packed into its share of the remaining capacity in a separate task.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardledger.llm.columns import text_sha256, text_or_empty
from cardledger.llm.runtime import prepare_python_workers, save, unpack_struct
from cardledger.operators.keyed import broadcast_if_small, null_safe_join
from cardledger.session import parallelism

ROW_OVERHEAD_BYTES = 8
GROUPS_PER_LOT = 20_000
# A group is large at or above this fraction of a shard, so there are at most 3 * 64 per shard.
LARGE_GROUP_SHARE = 1 / 64

_DIMENSIONS = ("bytes", "tokens", "rows")
_LEVELLING_ITEMS_PER_BIN = 8


def stored_size(text_col: str = "text") -> Column:
    """Return a document's stored size in bytes: its UTF-8 text plus a length prefix."""
    return F.octet_length(text_or_empty(text_col)).cast("long") + ROW_OVERHEAD_BYTES


def assign_shards(
    docs_df: DataFrame,
    num_shards: int,
    text_col: str = "text",
    tokens: Column | None = None,
    keep: Sequence[Column | str] = ("*",),
) -> DataFrame:
    """Return the ``keep`` columns, each row's ``shard`` and its contiguous zero-based ``slot``.

    ``tokens`` is the row's token count and defaults to its word count; null counts as 0. Shards are
    balanced by bytes first, then by tokens and rows as far as whole groups allow. Identical texts
    share a shard unless their total size exceeds its capacity, in which case the group is split.

    Null texts are treated as empty. Ids are ignored, so each duplicate row gets its own slot.
    Existing ``shard`` and ``slot`` columns are replaced. Empty input returns no rows.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    if tokens is None:
        tokens = F.regexp_count(F.col(text_col), F.lit(r"\S+"))
    df = docs_df.select(
        F.monotonically_increasing_id().alias("row"),
        text_sha256(text_col).alias("group"),
        stored_size(text_col).alias("bytes"),
        F.zeroifnull(tokens).cast("long").alias("tokens"),
        F.lit(1).alias("rows"),
        F.struct(*keep).alias("kept"),
    )
    df = save(df, "shard-rows")
    capacity = (
        np.array([max(1, n or 0) for n in df.agg(*_dimension_sums()).first()])
        / num_shards
    )
    salted_df = _salt_oversized_groups(df.drop("kept"), capacity[0], num_shards)
    assignments_df = _assign_groups_to_shards(
        save(salted_df.groupBy("group").agg(*_dimension_sums()), "shard-groups"),
        capacity,
        num_shards,
    )
    sharded_df = save(
        null_safe_join(salted_df, assignments_df, ["group"]).select("row", "shard"),
        "shards",
    )
    return unpack_struct(
        df.join(_assign_slots(sharded_df, num_shards), "row"), "kept", ["shard", "slot"]
    )


def write_shards(
    docs_df: DataFrame, path: str, num_shards: int, text_col: str = "text"
) -> None:
    """Write documents as Parquet, partitioned by shard, with each shard's files in slot order."""
    sharded_df = assign_shards(docs_df, num_shards, text_col).repartitionByRange(
        "shard", "slot"
    )
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def place_by_dot_product(sizes: np.ndarray, free_capacity: np.ndarray) -> np.ndarray:
    """Assign each row of ``sizes`` to a bin, or to the one with the most free bytes if none fits.

    Items are processed in descending order of their largest dimension. The last few are ordered by
    bytes instead, to balance the byte totals.
    """
    free_capacity = free_capacity.copy()
    assignments = np.empty(len(sizes), np.int32)
    order = np.argsort(-sizes.max(axis=1), kind="stable")
    tail = order[-_LEVELLING_ITEMS_PER_BIN * len(free_capacity) :]
    tail[:] = tail[np.argsort(-sizes[tail, 0], kind="stable")]
    for item_idx, size in zip(order, sizes[order], strict=True):
        fits = free_capacity[:, 0] >= size[0]
        scores = (
            np.where(fits, free_capacity @ size, -np.inf)
            if fits.any()
            else free_capacity[:, 0]
        )
        assignments[item_idx] = best_bin = scores.argmax()
        free_capacity[best_bin] -= size
    return assignments


def _dimension_sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in _DIMENSIONS]


def _salt_oversized_groups(
    rows: DataFrame, shard_bytes: float, num_shards: int
) -> DataFrame:
    """Salt the keys of groups larger than a shard. There are fewer than ``num_shards`` of them."""
    sizes_df = rows.groupBy("group").agg(F.sum("bytes").alias("bytes"))
    oversized_keys = [
        row.group for row in sizes_df.filter(F.col("bytes") > shard_bytes).collect()
    ]
    salt = F.pmod(F.xxhash64("row"), F.lit(round(num_shards / LARGE_GROUP_SHARE)))
    salted_key = F.concat("group", salt.cast("string").cast("binary"))
    key = F.col("group")
    return rows.withColumn(
        "group", F.when(key.isin(oversized_keys), salted_key).otherwise(key)
    )


def _assign_groups_to_shards(
    groups_df: DataFrame, capacity: np.ndarray, num_shards: int
) -> DataFrame:
    """Assign each ``group`` a ``shard``, normalizing sizes by capacity so they are comparable."""
    normalized_sizes = {
        name: F.col(name) / float(limit) for name, limit in zip(_DIMENSIONS, capacity)
    }
    groups_df = groups_df.withColumns(normalized_sizes)
    free_capacity = np.ones((num_shards, len(_DIMENSIONS)))
    is_large = F.greatest(*_DIMENSIONS) >= LARGE_GROUP_SHARE
    large_df = save(
        _pack_lots(groups_df.filter(is_large), 1, free_capacity, fill=False),
        "large-groups",
    )
    for shard, *load in large_df.groupBy("shard").agg(*_dimension_sums()).collect():
        free_capacity[shard] -= load
    num_buckets = max(1, math.ceil(groups_df.count() / GROUPS_PER_LOT))
    small_df = _pack_lots(
        groups_df.filter(~is_large),
        num_buckets,
        free_capacity.clip(min=1e-12),
        fill=True,
    )
    return large_df.union(small_df).select("group", "shard")


def _pack_lots(
    groups_df: DataFrame, num_buckets: int, free_capacity: np.ndarray, fill: bool
) -> DataFrame:
    """Pack each hash bucket into ``free_capacity``, scaled to the bucket's total size if ``fill``."""

    def pack_bucket(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("group")
        sizes = np.column_stack([bucket[name].to_numpy() for name in _DIMENSIONS])
        bucket_capacity = (
            free_capacity / free_capacity.sum(axis=0) * sizes.sum(axis=0)
            if fill
            else free_capacity
        )
        # Rotate the tie-breaking order per bucket so that small imbalances cancel out.
        shard_order = np.roll(
            np.arange(len(free_capacity), dtype=np.int32), bucket["lot"][0].as_py()
        )
        assignments = shard_order[
            place_by_dot_product(sizes, bucket_capacity[shard_order])
        ]
        return bucket.drop_columns("lot").append_column("shard", pa.array(assignments))

    bucketed_df = prepare_python_workers(groups_df).withColumn(
        "lot", F.pmod(F.xxhash64("group"), F.lit(num_buckets))
    )
    schema = "group binary, bytes double, tokens double, rows double, shard int"
    return bucketed_df.groupBy("lot").applyInArrow(pack_bucket, schema)


def _assign_slots(sharded_df: DataFrame, num_shards: int) -> DataFrame:
    """Number each shard's rows in parallel slices, offset by the row count of preceding slices."""
    num_slices = parallelism(sharded_df.sparkSession)
    sliced_df = sharded_df.withColumn(
        "slice", F.pmod(F.xxhash64("row"), F.lit(num_slices))
    )
    first_slot = F.sum("count").over(
        Window.partitionBy("shard").orderBy("slice")
    ) - F.col("count")
    offsets_df = (
        sliced_df.groupBy("shard", "slice").count().withColumn("first_slot", first_slot)
    )
    row_idx = (
        F.row_number().over(Window.partitionBy("shard", "slice").orderBy("row")) - 1
    )
    return (
        sliced_df.withColumn("place", row_idx)
        .join(
            broadcast_if_small(offsets_df, num_shards * num_slices), ["shard", "slice"]
        )
        .select("row", "shard", (F.col("first_slot") + F.col("place")).alias("slot"))
    )
