"""Exact top-N item similarity by number of shared members, with bounded fan-out.

A member with ``d`` items contributes to ``d * d`` pair counts. That is cheap for a narrow member
but infeasible for a wide one that has nearly every item, so most pairs are never generated:

* Overlaps with the most popular items are summed from bitmasks. The n-th largest is a lower bound
  that any other item must meet.
* Each item generates candidates from its smaller members only, skipping too few members to meet
  the bound on their own. Skipped members are then checked against the remaining candidates only.
* Wide members are counted between *equivalence classes* of items with identical wide members.
  A single member with every item produces one class, and therefore a single count.

An item that shares no narrow member with another can still be in its top N, but only if it is in
the top N by wide members alone. Adding those few items as candidates keeps the result exact.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardledger.operators.keyed import broadcast_if_small, null_safe_join, top_n_per_key
from cardledger.session import (
    checkpoint_and_observe,
    checkpoint_df,
    parallelism,
    materialize_parquet,
)

ITEMS_PER_TILE = 256
POPULAR_ITEMS = 32
# Candidate thresholds between narrow and wide members, measured in tiles.
CANDIDATE_SPLIT_THRESHOLDS = tuple(4**exponent for exponent in range(8))


def find_top_overlaps(
    memberships: DataFrame, n: int, tile_size: int = ITEMS_PER_TILE
) -> DataFrame:
    """Return the top ``n`` ``other`` items for each ``item`` in the ``(member, item)`` rows.

    Includes ``rank``, the ``shared`` member count and the ``jaccard`` similarity. Ties are broken
    by ascending ``other``.
    """
    memberships = checkpoint_df(memberships.distinct())
    counts = _count_candidate_overlaps(memberships, n, tile_size)
    top_pairs = top_n_per_key(counts, ["item"], [F.desc("shared"), "other"], n, "rank")
    item_sizes = memberships.groupBy("item").count()
    for side in ("item", "other"):
        top_pairs = null_safe_join(
            top_pairs, item_sizes.toDF(side, f"{side}_size"), [side]
        )
    jaccard = F.col("shared") / (
        F.col("item_size") + F.col("other_size") - F.col("shared")
    )
    return top_pairs.select("item", "rank", "other", "shared", jaccard.alias("jaccard"))


def _count_candidate_overlaps(
    memberships: DataFrame, n: int, tile_size: int
) -> DataFrame:
    tiled_df, large_member_count = _with_tiles(memberships, tile_size)
    if not large_member_count:
        return _count_narrow_overlaps(tiled_df, F.lit(False), n)
    # With this few large members, all possible equivalence classes fit in one tile.
    fits_one_tile = large_member_count < tile_size.bit_length()
    is_wide = F.col("tiles") > (
        1
        if fits_one_tile
        else _choose_split_threshold(tiled_df.filter("tiles > 1"), tile_size)
    )
    classes, class_overlaps = _count_class_overlaps(tiled_df.filter(is_wide), tile_size)
    return _add_wide_members(
        _count_narrow_overlaps(tiled_df, is_wide, n), classes, class_overlaps, n
    )


def _count_narrow_overlaps(tiled_df: DataFrame, is_wide: Column, n: int) -> DataFrame:
    """Count the narrow members each item shares with each of its top-``n`` candidates."""
    item_sizes = (
        tiled_df.groupBy("item")
        .count()
        .orderBy(F.desc("count"), "item")
        .take(POPULAR_ITEMS + 1)
    )
    popular_items = [item for item, _ in item_sizes[:POPULAR_ITEMS]]
    max_tail_size = sum(count for _, count in item_sizes[POPULAR_ITEMS:])
    rows = materialize_parquet(
        _with_member_stats(tiled_df.withColumn("is_wide", is_wide), popular_items),
        "facts",
    )
    narrow_df = rows.filter("NOT is_wide")

    bit_sums = F.array(
        *(F.sum(F.getbit("popular", F.lit(bit))) for bit in range(POPULAR_ITEMS))
    )
    popular_overlaps = checkpoint_df(
        narrow_df.groupBy("item")
        .agg(bit_sums.alias("sums"))
        .select("item", F.posexplode("sums").alias("bit", "shared"))
        .select("item", F.get(F.lit(popular_items), "bit").alias("other"), "shared")
        .filter("shared > 0 AND item != other")
    )
    bounds = broadcast_if_small(
        *checkpoint_and_observe(
            _compute_pruning_bounds(rows, popular_overlaps, n, max_tail_size)
        )
    )
    probe_df = null_safe_join(narrow_df, bounds, ["item"])
    generates_candidates = F.expr("size <= listed_size")
    tail_df = narrow_df.filter(~F.col("item").isin(popular_items)).select(
        "member",
        F.col("item").alias("other"),
        F.pmod(F.hash("item"), "tiles").alias("tile"),
    )
    candidates = checkpoint_df(
        probe_df.filter(generates_candidates)
        .withColumn("tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        # Rows fan out downstream, so the partition count must not be based on the current size.
        .repartition(parallelism(tiled_df.sparkSession), "member", "tile")
        .join(tail_df, ["member", "tile"])
        .groupBy("item", "other", "needed")
        .agg(F.count("*").alias("shared"))
        .filter("item != other AND shared >= needed")
        .drop("needed")
    )
    skipped_df = probe_df.filter(~generates_candidates).join(candidates, "item")
    matches = skipped_df.join(tail_df, ["member", "other"], "semi").select(
        "item", "other", F.lit(1)
    )
    counts = (
        candidates.union(matches)
        .groupBy("item", "other")
        .agg(F.sum("shared").alias("shared"))
    )
    return counts.union(popular_overlaps)


def _with_member_stats(tiled_df: DataFrame, popular_items: list) -> DataFrame:
    """Add each member's ``size`` and a bitmask of the ``popular_items`` it has."""
    bit = F.array_position(F.lit(popular_items), F.col("item")) - 1
    item_mask = F.when(
        bit >= 0, F.call_function("shiftleft", F.expr("1L"), bit.cast("int"))
    )
    stats = F.count("*").alias("size"), F.bit_or(item_mask).alias("popular")
    return null_safe_join(tiled_df, tiled_df.groupBy("member").agg(*stats), ["member"])


def _compute_pruning_bounds(
    rows: DataFrame, popular_overlaps: DataFrame, n: int, max_tail_size: int
) -> DataFrame:
    """Compute the candidate pruning bounds for each item.

    ``listed_size`` is the size of the largest member used to generate candidates, and ``needed``
    is the minimum overlap a candidate must have across the members used.
    """
    ranked_df = top_n_per_key(popular_overlaps, ["item"], [F.desc("shared")], n, "rank")
    bounds = ranked_df.filter(F.col("rank") == n).select(
        "item", F.col("shared").alias("bound")
    )
    size_counts = (
        rows.groupBy("item", "size", "is_wide").count().join(bounds, "item", "left")
    )
    bound = F.zeroifnull("bound")
    cumulative_count = F.sum("count").over(
        Window.partitionBy("item").orderBy(F.desc("size"))
    )
    is_skipped = (
        F.col("is_wide") | (2 * cumulative_count <= bound) | (bound > max_tail_size)
    )
    return (
        size_counts.withColumn("left_out", is_skipped)
        .groupBy("item")
        .agg(
            F.expr("max(if(left_out, 0, size))").alias("listed_size"),
            (F.max(bound) - F.expr("sum(if(left_out, count, 0))")).alias("needed"),
        )
    )


def _with_tiles(memberships: DataFrame, tile_size: int) -> tuple[DataFrame, int]:
    """Add each member's tile count as ``tiles``, and return the number of multi-tile members."""
    tile_counts = memberships.groupBy("member").agg(
        F.ceil(F.count("*") / tile_size).alias("tiles")
    )
    large_members, count = checkpoint_and_observe(tile_counts.filter("tiles > 1"))
    tiled_df = null_safe_join(
        memberships, broadcast_if_small(large_members, count), ["member"], "left"
    )
    return tiled_df.fillna(1, "tiles"), count


def _choose_split_threshold(tiled_df: DataFrame, tile_size: int) -> int:
    """Choose the tile count above which a member is treated as wide. Affects performance only.

    Each additional wide member splits the equivalence classes further, so it is cheaper to count
    a large number of medium-sized members directly.
    """
    tiles = F.col("tiles")
    digests = [
        _hash_member_set(tiles > threshold).alias(f"above_{threshold}")
        for threshold in CANDIDATE_SPLIT_THRESHOLDS
    ]
    classes = tiled_df.groupBy("item").agg(*digests).drop("item")
    class_counts = classes.agg(*map(F.approx_count_distinct, classes.columns)).first()
    widths = (
        F.when(tiles > threshold, F.least(tiles, F.lit(count / tile_size))).otherwise(
            tiles
        )
        for threshold, count in zip(
            CANDIDATE_SPLIT_THRESHOLDS, class_counts, strict=True
        )
    )
    costs = (
        tiled_df.drop("item")
        .distinct()
        .agg(*(F.sum(width**2) for width in widths))
        .first()
    )
    return CANDIDATE_SPLIT_THRESHOLDS[costs.index(min(costs))]


def _hash_member_set(condition: Column) -> Column:
    """Aggregate the members matching ``condition`` into a 128-bit hash without collecting them."""
    hashes = (
        F.bit_xor(F.when(condition, F.xxhash64(F.lit(salt), "member")))
        for salt in range(2)
    )
    return F.concat_ws(":", *hashes)


def _count_pair_overlaps(tiled_df: DataFrame) -> DataFrame:
    """Count shared members per item pair. A basket holds one or two tiles of a member's items."""

    def get_tile(item_col: str) -> Column:
        return F.pmod(F.hash(item_col), "tiles")

    tile_pair = F.sort_array(F.array(get_tile("item"), "second_tile"))
    baskets = (
        tiled_df.withColumn(
            "second_tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
        )
        .select("member", "tiles", tile_pair.alias("basket"), "item")
        # Rows fan out downstream, so the partition count must not be based on the current size.
        .repartition(parallelism(tiled_df.sparkSession), "member", "basket")
        .groupBy("member", "tiles", "basket")
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
    )
    pair_counts = (
        baskets.select("*", F.posexplode("items").alias("place", "high"))
        .withColumn("low", F.explode(F.slice("items", 1, F.col("place"))))
        .filter(
            (F.col("basket")[0] == F.col("basket")[1])
            | (get_tile("low") != get_tile("high"))
        )
        .groupBy("low", "high")
        .agg(F.count("*").alias("shared"))
    )
    symmetric_pairs = F.array(
        F.struct(F.col("low").alias("item"), F.col("high").alias("other")),
        F.struct(F.col("high").alias("item"), F.col("low").alias("other")),
    )
    return pair_counts.select(F.inline(symmetric_pairs), "shared")


def _count_class_overlaps(
    wide_df: DataFrame, tile_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return each item's class, and the shared wide-member counts between and within classes."""
    classes = checkpoint_df(
        wide_df.groupBy("item").agg(_hash_member_set(F.lit(True)).alias("item_class"))
    )
    class_members = (
        null_safe_join(wide_df, classes, ["item"])
        .select("member", "item_class")
        .distinct()
    )
    class_members = checkpoint_df(class_members.toDF("member", "item"))
    inter_class = _count_pair_overlaps(_with_tiles(class_members, tile_size)[0])
    intra_class = class_members.groupBy("item", F.col("item").alias("other")).count()
    return classes, checkpoint_df(
        inter_class.union(intra_class).toDF("item_class", "other_class", "wide")
    )


def _add_wide_members(
    narrow_overlaps: DataFrame, classes: DataFrame, class_overlaps: DataFrame, n: int
) -> DataFrame:
    # Keep n + 1 rows, because an item is also a candidate for its own class.
    other_classes = classes.toDF("other", "other_class")
    representatives = top_n_per_key(
        other_classes, ["other_class"], ["other"], n + 1, "rank"
    ).drop("rank")
    class_candidates = null_safe_join(class_overlaps, representatives, ["other_class"])
    top_per_class = top_n_per_key(
        class_candidates, ["item_class"], [F.desc("wide"), "other"], n + 1, "rank"
    )
    wide_candidates = null_safe_join(
        classes, top_per_class.select("item_class", "other"), ["item_class"]
    )
    candidates = (
        narrow_overlaps.union(
            wide_candidates.filter("item != other").select("item", "other", F.lit(0))
        )
        .groupBy("item", "other")
        .agg(F.sum("shared").alias("shared"))
    )
    candidates = null_safe_join(candidates, classes, ["item"], "left")
    candidates = null_safe_join(candidates, other_classes, ["other"], "left")
    candidates = null_safe_join(
        candidates, class_overlaps, ["item_class", "other_class"], "left"
    )
    shared_count = F.col("shared") + F.coalesce("wide", F.lit(0))
    return candidates.select("item", "other", shared_count.alias("shared"))
