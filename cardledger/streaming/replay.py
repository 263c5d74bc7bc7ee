"""Replay a table as a stream to run streaming jobs over recorded data."""

import uuid
from collections import deque
from collections.abc import Callable, Iterable, Sequence
from functools import partial
from itertools import groupby
from pathlib import Path
from typing import Self
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cardledger.operators.ordered import assign_time_slices
from cardledger.session import parallelism, run_concurrently, new_scratch_path
from cardledger.sources.datasets import (
    filled_table,
    load_dataset,
    load_history,
    load_messages,
)
from cardledger.sources.folder import Folder
from cardledger.sources.store import Store
from cardledger.sources.table import TransactionTable
from cardledger.streaming.sink import ZERO_INTERVAL_SETTINGS, StreamSettings

TIME_SLICES = 3
MIN_ROWS_PER_FILE = 20_000

StreamJob = Callable[[DataFrame, Store, StreamSettings], StreamingQuery]


class Replay:
    """A file source that stages all rows in numbered slices and releases them to ``path`` in order.

    Each slice is a folder with any number of files. It is released by a single atomic rename, so
    it becomes exactly one micro-batch regardless of its size.
    """

    def __init__(
        self, spark: SparkSession, root: str, schema: StructType | None = None
    ):
        self._spark = spark
        self._schema = schema
        self._folder = Folder(spark, root)
        self._folder.make("released")
        slice_ids = (
            int(name.removeprefix("slice=")) for name in self._folder.names("waiting")
        )
        self._waiting = deque(sorted(slice_ids))
        self.path = self._folder.path("released")

    @classmethod
    def of_rows(
        cls, df: DataFrame, slice_no: Column, columns: Sequence[str] = ("*",)
    ) -> Self:
        """Stage rows for ``stream``, in files small enough to spread reads across all cores."""
        spark = df.sparkSession
        root = new_scratch_path(spark, "replay")
        rows_per_file = max(
            MIN_ROWS_PER_FILE, df.count() // (2 * TIME_SLICES * parallelism(spark))
        )
        sliced_df = df.select(*columns, slice_no.alias("slice"))
        writer = sliced_df.write.option("maxRecordsPerFile", rows_per_file)
        writer.partitionBy("slice").parquet(f"{root}/waiting")
        return cls(spark, root, sliced_df.drop("slice").schema)

    @classmethod
    def of_files(
        cls, files: DataFrame, slice_no: Column, name: Column, content: Column
    ) -> Self:
        """Stage one text file per row, to be released under ``path`` as ``file=<name>``.

        Non-empty content gets a trailing newline. If the shared folder is not mounted, Spark's
        writer creates the files, and ``file=<name>`` is a partition directory containing each one.
        """
        spark = files.sparkSession
        folder = Folder(spark, new_scratch_path(spark, "replay"))
        sliced_df = files.select(slice_no, name, content).toDF("slice", "file", "text")
        sliced_df = sliced_df.repartition(parallelism(spark), "file")
        if mount_path := folder.mounted_path():
            _write_slices_to_mount(sliced_df, mount_path)
            return cls(spark, folder.root)
        sliced_df.filter("text != ''").write.partitionBy("slice", "file").text(
            folder.path("waiting")
        )
        for slice_id, file_name, _ in sliced_df.filter(
            "text = '' OR text IS NULL"
        ).collect():
            folder.create_file(f"waiting/slice={slice_id}/file={file_name}/empty", b"")
        return cls(spark, folder.root)

    def stream(self) -> DataFrame:
        """Return a stream of the slices already released and any released later."""
        reader = self._spark.readStream.schema(self._schema)
        return reader.parquet(self.path, recursiveFileLookup=True)

    def release(self) -> bool:
        """Release the next slice to the stream. Return False if none remain."""
        if not self._waiting:
            return False
        slice_id = self._waiting.popleft()
        self._folder.move(f"waiting/slice={slice_id}", f"released/{slice_id}")
        return True

    def feed(self, query: StreamingQuery, slices: int | None = None) -> None:
        """Process the next ``slices`` (default: all remaining) in a running query, then stop it."""
        try:
            query.processAllAvailable()
            for _ in range(len(self._waiting) if slices is None else slices):
                self.release()
                query.processAllAvailable()
        finally:
            query.stop()

    def run(
        self, job: StreamJob, store: Store | None = None, restart: bool = False
    ) -> Store:
        """Replay all slices through a job and return its store, creating one if none is given.

        With ``restart`` the job is stopped after the first slice and resumed from its checkpoint.
        """
        store = store or Store(self._spark, new_scratch_path(self._spark, "results"))
        if restart:
            self.feed(job(self.stream(), store, ZERO_INTERVAL_SETTINGS), slices=1)
        self.feed(job(self.stream(), store, ZERO_INTERVAL_SETTINGS))
        return store


def _write_slices_to_mount(sliced_df: DataFrame, root: str) -> None:
    """Write each file atomically from its task, so that task retries are safe.

    This bypasses Spark's writer, which needs a directory per name and commits them sequentially.
    """

    def write_partition(rows: Iterable[Row]) -> None:
        temp_path = Path(root, "drafts", uuid.uuid4().hex, "draft")
        temp_path.parent.mkdir(parents=True)
        for (slice_id, file_name), file_rows in groupby(
            rows, lambda row: (row.slice, row.file)
        ):
            temp_path.write_bytes(
                b"".join(row.text + b"\n" for row in file_rows if row.text)
            )
            slice_dir = Path(root, "waiting", f"slice={slice_id}")
            slice_dir.mkdir(parents=True, exist_ok=True)
            temp_path.replace(slice_dir / f"file={quote(file_name, safe='')}")

    binary_df = sliced_df.withColumn("text", F.col("text").cast("binary"))
    binary_df.sortWithinPartitions("slice", "file").foreachPartition(write_partition)


def replay_topic(
    spark: SparkSession, data_dir: str, slices: int = TIME_SLICES
) -> Replay:
    """Build a replay of ``topic_messages`` in their original arrival order."""
    slice_no = assign_time_slices(
        load_dataset(spark, data_dir, "topic_messages"), "appended_at", slices
    )
    return Replay.of_rows(load_messages(spark, data_dir), slice_no)


def replay_batches(spark: SparkSession, data_dir: str) -> Replay:
    """Build a replay of ``batch_rows`` with one slice per ``batch_id``."""
    return Replay.of_rows(
        load_dataset(spark, data_dir, "batch_rows"), F.col("batch_id")
    )


def replay_stored(txns: DataFrame, columns: Sequence[str] = ("*",)) -> Replay:
    """Build a replay of stored transactions in processing-time order."""
    return Replay.of_rows(
        txns, assign_time_slices(txns, "processing_timestamp", TIME_SLICES), columns
    )


def replay_history(spark: SparkSession, data_dir: str, *columns: str) -> Replay:
    """Apply ``replay_stored`` to the given columns of all stored transactions."""
    return replay_stored(load_history(spark, data_dir), columns)


def prepare_replay_and_table(
    replay_factory: Callable[..., Replay],
    spark: SparkSession,
    data_dir: str,
    **options: int,
) -> tuple[Replay, TransactionTable]:
    """Build a replay and its pre-populated target table concurrently."""
    replay, table = run_concurrently(
        spark,
        partial(replay_factory, spark, data_dir, **options),
        partial(filled_table, spark, data_dir),
    )
    return replay, table
