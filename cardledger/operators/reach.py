"""Prune state scans so reads stay proportional to batch size, even with late-arriving rows.

State is stored in Parquet sorted by ``address``: a period number, such as the day, followed by a
hash of the key. Periods containing most of a batch are scanned in full. The addresses of late rows
are pushed down to the scan, where page statistics limit each lookup to one small page.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.operators.footprint import MAX_BLOCKS, merge_ranges
from cardledger.operators.keyed import prefilter_by_keys
from cardledger.session import IN_FILTER_PUSHDOWN_THRESHOLD
from cardledger.sources.store import DatasetLayout

ADDRESS = "address"
MAX_ROWS_PER_PAGE = 500
# Maximum point lookups per filter. The periods of any remaining rows are scanned in full.
MAX_LOOKUPS = 20_000
# Scan a period in full if it has at least this many rows and this fraction of the largest period's.
BULK_ROWS, BULK_SHARE = 100, 0.1

_PARQUET_PAGE_OPTIONS = {
    "parquet.page.row.count.limit": MAX_ROWS_PER_PAGE,
    f"parquet.enable.dictionary#{ADDRESS}": False,
}
ADDRESS_LAYOUT = DatasetLayout(sort_by=[ADDRESS], options=_PARQUET_PAGE_OPTIONS)

_HASH_BITS = 32


def address(period: Column, *keys: Column | str) -> Column:
    """Compute the state address for a period and keys. Different keys may collide."""
    key_hash = F.pmod(F.hash(*keys).cast("bigint"), F.lit(1 << _HASH_BITS))
    return F.shiftleft(period.cast("bigint"), _HASH_BITS) + key_hash


@dataclass(frozen=True)
class AddressLookup:
    """A batch's lookup addresses, their count including duplicates, and a predicate covering them."""

    sought: DataFrame
    rows: int
    covers: Column

    @classmethod
    def of(cls, batch: DataFrame) -> Self:
        """Build a lookup from the ``address`` column of a batch."""
        lookup_df = batch.select(ADDRESS)
        period = F.shiftright(ADDRESS, _HASH_BITS).alias("period")
        period_counts = (
            lookup_df.groupBy(period)
            .count()
            .orderBy("count", "period")
            .take(MAX_BLOCKS + 1)
        )
        if len(period_counts) > MAX_BLOCKS:
            return cls(lookup_df, lookup_df.count(), F.lit(True))
        periods = [period_id for period_id, _ in period_counts]
        counts = [count for _, count in period_counts]
        full_scan_threshold = max(BULK_ROWS, BULK_SHARE * max(counts, default=0))
        num_sparse = min(
            bisect_left(counts, full_scan_threshold),
            bisect_right(list(accumulate(counts)), MAX_LOOKUPS),
        )
        predicates = _build_range_predicates(
            periods[num_sparse:]
        ) + _build_in_predicates(lookup_df, periods[:num_sparse])
        return cls(
            lookup_df, sum(counts), F.expr(_combine_with_or(predicates or ["false"]))
        )

    def within(self, state: DataFrame) -> DataFrame:
        """Filter ``state`` to the lookup addresses. May also keep all rows of some other addresses."""
        return prefilter_by_keys(state.filter(self.covers), self.sought, self.rows)


def _build_range_predicates(periods: Sequence[int]) -> list[str]:
    return [
        f"{ADDRESS} >= {low << _HASH_BITS} AND {ADDRESS} < {(high + 1) << _HASH_BITS}"
        for low, high in merge_ranges([(period, period) for period in sorted(periods)])
    ]


def _build_in_predicates(lookup_df: DataFrame, periods: Sequence[int]) -> list[str]:
    if not periods:
        return []
    sparse_df = lookup_df.filter(
        f"shiftright({ADDRESS}, {_HASH_BITS}) IN ({_format_long_literals(periods)})"
    )
    addresses = sorted({row[ADDRESS] for row in sparse_df.collect()})
    chunks = (
        addresses[i : i + IN_FILTER_PUSHDOWN_THRESHOLD]
        for i in range(0, len(addresses), IN_FILTER_PUSHDOWN_THRESHOLD)
    )
    return [f"{ADDRESS} IN ({_format_long_literals(chunk)})" for chunk in chunks]


def _format_long_literals(numbers: Sequence[int]) -> str:
    return ", ".join(f"{number}L" for number in numbers)


def _combine_with_or(predicates: Sequence[str]) -> str:
    """Combine predicates into a balanced OR tree, because Parquet traverses filters recursively."""
    mid = len(predicates) // 2
    return (
        f"({_combine_with_or(predicates[:mid])}) OR ({_combine_with_or(predicates[mid:])})"
        if mid
        else predicates[0]
    )
