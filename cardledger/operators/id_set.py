"""A bitmap-encoded id set that keeps lookups cheap at hundreds of billions of ids.

Ids are mostly consecutive, so each row covers 64 of them: a ``base`` (a multiple of 64) and a
bitmap, ``bits``. Scans and shuffles shrink by up to 64x, while sparse ids cost one row each.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.operators.footprint import Footprint
from cardledger.operators.keyed import broadcast_if_small
from cardledger.session import ROWS_PER_TASK

BITMAP_SCHEMA = "base bigint, bits bigint"


@dataclass(frozen=True)
class IdSet:
    """The union of the bitmaps in ``words``. A base may repeat, so ids can simply be appended."""

    words: DataFrame

    @classmethod
    def of(cls, df: DataFrame, row_count: int | None = None) -> Self:
        """Build a set from the non-null ``id`` values, merging bitmaps before the shuffle.

        The shuffle is skipped entirely if ``row_count`` is small enough for a single task.
        """
        bitmaps = df.filter("id IS NOT NULL").selectExpr(
            "id & -64 AS base", "shiftleft(1L, int(id & 63)) AS bits"
        )
        fits_one_task = row_count is not None and row_count <= ROWS_PER_TASK
        return cls(_merge_bitmaps(bitmaps.coalesce(1) if fits_one_task else bitmaps))

    def union(self, other: "IdSet") -> "IdSet":
        """Return the union of the two sets."""
        return IdSet(self.words.union(other.words))

    def size(self) -> int:
        """Return the number of distinct ids."""
        return (
            _merge_bitmaps(self.words).selectExpr("sum(bit_count(bits))").first()[0]
            or 0
        )

    def ids(self) -> DataFrame:
        """Explode each bitmap into one ``id`` row per set bit."""
        bit_offsets = self.words.filter("bits != 0").selectExpr(
            "*", "explode(sequence(0, 63)) AS place"
        )
        return bit_offsets.filter("getbit(bits, place) = 1").selectExpr(
            "base + place AS id"
        )

    def among(self, df: DataFrame, footprint: Footprint) -> DataFrame:
        """Return the exact intersection with a batch's ids, reading only bitmaps in its ranges."""
        batch_bitmaps = IdSet.of(df, footprint.rows).words.toDF("base", "wanted")
        lookup = broadcast_if_small(batch_bitmaps, footprint.filled)
        pruned_bitmaps = self.words.filter(footprint.covers("base", margin=63))
        return IdSet(
            pruned_bitmaps.join(lookup, "base").selectExpr(
                "base", "bits & wanted AS bits"
            )
        ).ids()


def _merge_bitmaps(bitmaps: DataFrame) -> DataFrame:
    return bitmaps.groupBy("base").agg(F.expr("bit_or(bits) AS bits"))
