"""A dataset with one current row per key, maintained by frequent small upserts."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.operators.keyed import first_per_key
from cardledger.sources.store import (
    REVISION_COL,
    UNSORTED_LAYOUT,
    Change,
    DatasetLayout,
    Snapshot,
    Store,
)

TOMBSTONE_COL = "removed"


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table: upserts append changed rows, reads take the latest revision per key.

    Late rows can touch every period, so copy-on-write would rewrite nearly the whole table for
    each batch. Compaction drops superseded revisions.
    """

    name: str
    schema: str
    keys: Sequence[str]
    layout: DatasetLayout = UNSORTED_LAYOUT

    def upsert(
        self, change: Change, rows: DataFrame, row_count: int | None = None
    ) -> None:
        """Insert or replace one row per key; a row with ``removed`` set to true deletes its key."""
        if TOMBSTONE_COL not in rows.columns:
            rows = rows.withColumn(TOMBSTONE_COL, F.lit(False))
        versioned_df = rows.withColumn(REVISION_COL, F.expr(f"{change.version + 1}L"))
        change.append(
            self.name, versioned_df, self.layout._replace(keys=self.keys), row_count
        )

    def revisions(self, snapshot: Snapshot) -> DataFrame:
        """Read all stored revisions, including tombstones."""
        return snapshot.read(
            self.name, f"{self.schema}, {TOMBSTONE_COL} boolean, {REVISION_COL} bigint"
        )

    def current(self, revisions: DataFrame) -> DataFrame:
        """Return each key's latest row, given all of its ``revisions``. Omits deleted keys."""
        latest_df = first_per_key(revisions, self.keys, [F.desc(REVISION_COL)])
        return latest_df.filter(~F.col(TOMBSTONE_COL)).drop(TOMBSTONE_COL, REVISION_COL)

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Read the current row for each key."""
        return self.current(self.revisions(snapshot))

    def read_newest(self, store: Store) -> DataFrame:
        """Read the current row for each key as of the store's latest commit."""
        return self.read(store.snapshot())
