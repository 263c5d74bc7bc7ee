"""Prune history scans to the value ranges present in a batch."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BLOCKS = 4096
MAX_RANGES = 32


@dataclass(frozen=True)
class Footprint:
    """A batch's row count, plus the non-null count and covering ranges of one integer column."""

    rows: int
    filled: int
    ranges: Sequence[tuple[int, int]]

    @classmethod
    def of(
        cls, batch: DataFrame, column: Column | str, block_bits: int = 0
    ) -> "Footprint":
        """Compute batch statistics, grouping ``column`` into blocks of ``2 ** block_bits`` values.

        Falls back to a single min/max range if the values occupy more than ``MAX_BLOCKS`` blocks.
        """
        agg_exprs = (F.expr("count(*)"), F.count(column), F.min(column), F.max(column))
        stat_names = ("rows", "filled", "low", "high")
        block_stats = batch.groupBy(F.shiftright(column, block_bits)).agg(*agg_exprs)
        blocks = (
            block_stats.toDF("block", *stat_names).orderBy("low").take(MAX_BLOCKS + 1)
        )
        if len(blocks) > MAX_BLOCKS:
            blocks = [batch.agg(*agg_exprs).toDF(*stat_names).first()]
        ranges = [(block.low, block.high) for block in blocks if block.low is not None]
        return cls(
            rows=sum(block.rows for block in blocks),
            filled=sum(block.filled for block in blocks),
            ranges=merge_ranges(ranges),
        )

    def covers(self, column: str, margin: int = 0) -> Column:
        """Build a pushdown-friendly predicate for ``column`` being within ``margin`` of a range."""
        predicates = [
            f"({column} >= {low - margin} AND {column} <= {high + margin})"
            for low, high in self.ranges
        ]
        return F.expr(" OR ".join(predicates) or "false")


def merge_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge contiguous sorted ranges, then the closest ones until at most ``MAX_RANGES`` remain."""
    if not ranges:
        return []
    gaps = {i: ranges[i][0] - ranges[i - 1][1] - 1 for i in range(1, len(ranges))}
    split_indices = sorted((i for i in gaps if gaps[i]), key=gaps.get, reverse=True)[
        : MAX_RANGES - 1
    ]
    boundaries = [0, *sorted(split_indices), len(ranges)]
    return [
        (ranges[start][0], ranges[end - 1][1]) for start, end in pairwise(boundaries)
    ]
