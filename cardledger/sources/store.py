"""Atomic commits across multiple Parquet datasets.

A batch must update the table, its quarantine and its log atomically, even with concurrent readers.
Plain appends cannot guarantee that, so Spark writes every load to a new folder, and the load
becomes visible only once a small versioned commit file lists it::

    <root>/<dataset>/load=<id>/[<partition>=<value>/]part-*.parquet
    <root>/commits/<version>/commit.json

Readers never see a partial batch, a crash leaves only unreferenced folders, and a replayed batch
detects its earlier commit. A store supports one writer at a time; a second one fails on commit.
Files are never overwritten or deleted.
"""

import json
import math
import uuid
from collections.abc import Iterable, Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cardledger.session import estimate_task_count, apply_tuning_defaults
from cardledger.sources.folder import Folder

ROWS_PER_FILE = 4_000_000

# Any dataset can be read with this extra column, the id of the load that wrote each row.
LOAD_FIELD = StructField("load", StringType())
REVISION_COL = "revision"

# The commit file marks a load as complete, so no _SUCCESS marker is needed.
_WRITE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


class Batch(NamedTuple):
    """A micro-batch or part of one. Numbering restarts per checkpoint, identified by ``writer``."""

    writer: str
    number: int
    part: int = 0


class DatasetLayout(NamedTuple):
    """A dataset's physical layout. For rows with equal ``keys``, the latest ``revision`` is current."""

    sort_by: Sequence[str] = ()
    partition_by: str | None = None
    keys: Sequence[str] = ()
    options: Mapping[str, object] = {}


UNSORTED_LAYOUT = DatasetLayout()


class ConcurrentWriteError(RuntimeError):
    """Another job committed first. None of this transaction is visible, and it can be retried."""


def estimate_write_tasks(spark: SparkSession, row_count: int) -> int:
    """Estimate the tasks needed to write ``row_count`` rows without exceeding ``ROWS_PER_FILE``."""
    return max(
        estimate_task_count(spark, row_count), math.ceil(row_count / ROWS_PER_FILE)
    )


class Snapshot:
    """The datasets as of one commit. Later commits do not affect it."""

    def __init__(self, store: "Store", commit: Mapping[str, Any]):
        self.store = store
        self.version: int = commit.get("version", 0)
        self.state: dict[str, Any] = dict(commit.get("state", {}))
        self._datasets = commit.get("datasets", {})
        self._applied = commit.get("applied", {})

    def has_applied(self, batch: Batch) -> bool:
        """Return whether the batch was committed in this or an earlier version."""
        return [batch.number, batch.part] <= self._applied.get(batch.writer, [])

    def names(self) -> list[str]:
        """Return the sorted names of the committed datasets."""
        return sorted(self._datasets)

    def parts(self, name: str) -> list[str]:
        """Return the folders that make up a dataset, relative to the store's root."""
        return list(self._datasets.get(name, {}).get("parts", ()))

    def layout(self, name: str) -> DatasetLayout:
        """Return the layout that a dataset was last written with."""
        return DatasetLayout(**self._datasets[name]["layout"])

    def read(
        self,
        name: str,
        schema: StructType | str | None = None,
        parts: Iterable[str] | None = None,
    ) -> DataFrame:
        """Read a dataset or selected parts. Given a ``schema``, a missing dataset reads as empty."""
        spark = self.store.spark
        folder = self.store.folder
        reader = spark.read.option("basePath", folder.path(name))
        paths = [
            folder.path(part) for part in (self.parts(name) if parts is None else parts)
        ]
        if schema is None:
            return reader.parquet(*paths, mergeSchema=True).drop(LOAD_FIELD.name)
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        if not paths:
            null_exprs = (
                f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`"
                for f in schema
            )
            return spark.range(1).selectExpr(*null_exprs).limit(0)
        stored_fields = [field for field in schema if field.name != LOAD_FIELD.name] + [
            LOAD_FIELD
        ]
        return (
            reader.schema(StructType(stored_fields))
            .parquet(*paths)
            .select(*schema.names)
        )


class Change(Snapshot):
    """Writes that become visible atomically on ``commit``; reads still see the starting snapshot.

    ``state`` holds small JSON values that are carried over from each commit to the next.
    """

    def __init__(self, store: "Store", commit: Mapping[str, Any]):
        super().__init__(store, commit)
        self._added: list[tuple[str, DatasetLayout, list[str]]] = []
        self._dropped: set[str] = set()

    def append(
        self,
        name: str,
        rows: DataFrame,
        layout: DatasetLayout = UNSORTED_LAYOUT,
        row_count: int | None = None,
    ) -> None:
        """Append rows, sizing partitions for the approximate ``row_count`` if one is given.

        A large load is range-partitioned on the sort columns. A small one skips that shuffle and
        is only sorted within its files, because compaction will merge it with others.
        """
        if row_count is not None:
            num_partitions = estimate_write_tasks(self.store.spark, row_count)
            if layout.sort_by and row_count > ROWS_PER_FILE:
                rows = rows.repartitionByRange(num_partitions, *layout.sort_by)
            else:
                rows = rows.coalesce(num_partitions)
        self.write(name, rows, layout)

    def write(
        self, name: str, rows: DataFrame, layout: DatasetLayout, **options: object
    ) -> None:
        """Append rows that are already partitioned to match the desired output files."""
        folder = self.store.folder
        load_path = f"{name}/load={uuid.uuid4().hex}"
        sorted_df = (
            rows.sortWithinPartitions(*layout.sort_by) if layout.sort_by else rows
        )
        writer = sorted_df.write.options(
            **{**_WRITE_OPTIONS, **layout.options, **options}
        )
        writer.parquet(folder.path(load_path), partitionBy=layout.partition_by)
        parts = (
            [f"{load_path}/{p}" for p in folder.names(load_path)]
            if layout.partition_by
            else [load_path]
        )
        self._added.append((name, layout, parts))

    def drop(self, parts: Iterable[str]) -> None:
        """Remove parts from their dataset. Their files remain for readers of earlier versions."""
        self._dropped.update(parts)

    def commit_on_top(self) -> None:
        """Commit a rewrite on the latest version, unless a part it replaces was already dropped."""
        rebased_txn = self.store.begin()
        if self._dropped <= {
            part for name in rebased_txn.names() for part in rebased_txn.parts(name)
        }:
            rebased_txn._added, rebased_txn._dropped = self._added, self._dropped
            rebased_txn.commit()

    def commit(
        self, batch: Batch | None = None, entry: Mapping[str, Any] | None = None
    ) -> None:
        """Commit the transaction, mark ``batch`` as applied and add ``entry`` to the log."""
        commit = {
            "version": self.version + 1,
            "entry": entry,
            "state": self.state,
            "applied": self._applied | ({batch.writer: batch[1:]} if batch else {}),
            "datasets": self._datasets_after(),
        }
        commit_json = json.dumps(commit, default=str)
        try:
            self.store.folder.create_file(
                _commit_file_path(self.version + 1), commit_json.encode()
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{error} was committed by another job"
            ) from error
        self.store.committed(Snapshot(self.store, commit))

    def _datasets_after(self) -> dict[str, dict]:
        datasets = {
            name: dataset
            | {"parts": [p for p in dataset["parts"] if p not in self._dropped]}
            for name, dataset in self._datasets.items()
        }
        for name, layout, parts in self._added:
            existing_parts = datasets.get(name, {}).get("parts", [])
            datasets[name] = {
                "layout": layout._asdict(),
                "parts": existing_parts + parts,
            }
        return datasets


class Store:
    """A collection of versioned datasets under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        apply_tuning_defaults(spark)
        self.spark = spark
        self.folder = Folder(spark, root)
        self._known_version = 0

    @staticmethod
    def exists(spark: SparkSession, root: str) -> bool:
        """Return whether anything has been committed under ``root``."""
        return Folder(spark, root).exists(_commit_file_path(1))

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at ``version``, defaulting to the latest."""
        return Snapshot(
            self, self._load(self._newest() if version is None else version)
        )

    def begin(self) -> Change:
        """Start a write transaction from the latest version."""
        return Change(self, self._load(self._newest()))

    def log(self, entry_schema: str) -> DataFrame:
        """Return the log entry and ``version`` of every commit that has an entry."""
        schema = f"version bigint, entry struct<{entry_schema}>"
        commits = (
            self.spark.read.json(
                self.folder.path("commits"), schema, recursiveFileLookup=True
            )
            if self._newest()
            else self.snapshot().read("commits", schema)
        )
        return commits.filter(F.col("entry").isNotNull()).select("version", "entry.*")

    def committed(self, snapshot: Snapshot) -> None:
        """Hook called after each commit made through this instance."""

    def _newest(self) -> int:
        """Find the latest version by galloping search. Versions have no gaps, so no listing is needed."""
        version, step = self._known_version, 1
        while step:
            if self.folder.exists(_commit_file_path(version + step)):
                version += step
                step *= 2
            else:
                step //= 2
        self._known_version = version
        return version

    def _load(self, version: int) -> dict:
        return (
            json.loads(self.folder.read_text(_commit_file_path(version)))
            if version
            else {}
        )


def _commit_file_path(version: int) -> str:
    return f"commits/{version:012d}/commit.json"
