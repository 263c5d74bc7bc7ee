"""Input feed definitions for the table. Every load job supports every feed."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

from pyspark.sql import DataFrame

from cardledger.operators.constraints import screen
from cardledger.operators.keyed import first_per_key
from cardledger.operators.records import (
    flatten_struct,
    from_cells,
    from_fields,
    from_messages,
    split_by_reason,
)


@dataclass(frozen=True)
class Feed:
    """An input type and its parser. The ``position`` columns order and uniquely identify rows.

    For a ``traced`` feed, the table also records each stored id's source position as lineage.
    """

    name: str
    position: tuple[str, ...]
    to_records: Callable[[DataFrame], DataFrame]
    traced: bool = False

    def reading(self, **options: object) -> Self:
        """Return a copy of the feed with parser options, such as an export's ``date_formats``."""
        return replace(self, to_records=partial(self.to_records, **options))

    def screen(self, df: DataFrame) -> DataFrame:
        """Parse and validate rows, returning each with its typed record or first reject reason."""
        return screen(self.to_records(df))

    def storable(self, df: DataFrame) -> DataFrame:
        """Return the position and ten table fields of rows that pass all row-level constraints."""
        return flatten_struct(split_by_reason(self.screen(df)).ok, keep=self.position)

    def first_versions(self, df: DataFrame) -> DataFrame:
        """Return the first valid row per id, as a load into an empty table would keep."""
        return first_per_key(self.storable(df), ["id"], self.position)


MESSAGE_FEED = Feed(
    "messages", ("appended_at", "partition_no", "offset_no"), from_messages, traced=True
)
BATCH_FEED = Feed("batches", ("batch_id", "row_no"), from_fields)
EXPORT_FEED = Feed("export", ("row_no",), from_cells)
FILE_FEED = Feed(
    "files", ("landed_at", "file_id", "record_no"), from_cells, traced=True
)
