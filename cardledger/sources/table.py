"""The transactions table: Parquet in 7-day chunks, with a unique id and optimized lookups.

``rows``
    The 14 stored columns, partitioned by ``chunk_start``. Files are sorted by client and have a
    Bloom filter on the merchant, so lookups on either column skip most of each chunk.
``ids``
    An index of every id ever stored, as a sorted ``IdSet``. Deduplicating a batch reads a few
    ranges of this index instead of scanning every chunk.
``origins``
    The source message or file record of each id.
``quarantine_<feed>``
    Rejected rows in their feed's original format, with the reject reason.
"""

from collections import defaultdict
from collections.abc import Iterable
from dataclasses import asdict
from datetime import datetime
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from cardledger.functions.clock import format_chunk_start, chunk_start, wall_clock
from cardledger.operators.admission import LoadReport, admit, compute_id_footprint
from cardledger.operators.enrich import with_calendar, with_processing_timestamp
from cardledger.operators.feeds import Feed
from cardledger.operators.id_set import BITMAP_SCHEMA, IdSet
from cardledger.schema import (
    CHUNK_INTERVAL_DAYS,
    PROCESSING_TS_COL,
    FIELDS_WITH_TIMESTAMP,
    TABLE_SCHEMA,
    MAX_TEXT_LENGTHS,
)
from cardledger.session import parallelism, run_concurrently
from cardledger.sources.compaction import TARGET_FILE_BYTES, compact_dataset
from cardledger.sources.store import (
    LOAD_FIELD,
    Change,
    DatasetLayout,
    Snapshot,
    Store,
    estimate_write_tasks,
)

ROWS_DATASET = "rows"
IDS_DATASET = "ids"
ORIGINS_DATASET = "origins"
CHUNK_COL = "chunk_start"
CHUNKED_SCHEMA = StructType([*TABLE_SCHEMA.fields, StructField(CHUNK_COL, DateType())])

# Without an expected distinct count, a Bloom filter adds a megabyte to even the smallest file.
MERCHANTS_PER_FILE = 200_000
_MERCHANT_NDV_OPTION = "parquet.bloom.filter.expected.ndv#merchant_id"
_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.enabled#merchant_id": True,
    _MERCHANT_NDV_OPTION: MERCHANTS_PER_FILE,
}

ROW_LAYOUT = DatasetLayout(
    sort_by=(CHUNK_COL, "client_id", "id"),
    partition_by=CHUNK_COL,
    options=_BLOOM_FILTER_OPTIONS,
)
ID_LAYOUT = DatasetLayout(sort_by=("base",))

SMALL_BATCH_ROWS = 250_000
# Roughly one task per chunk in a year, since a small batch's late rows touch most of those chunks.
SMALL_BATCH_TASKS = 64
# For sizing index files: how many of a bitmap word's 64 ids are assumed to arrive in the same load.
IDS_PER_WORD = 8


def read_id_index(snapshot: Snapshot) -> IdSet:
    """Read the index of stored ids."""
    return IdSet(snapshot.read(IDS_DATASET, BITMAP_SCHEMA))


def origins(snapshot: Snapshot, position_schema: str) -> DataFrame:
    """Read the ids from traced feeds with the given position columns (null for other feeds)."""
    return snapshot.read(ORIGINS_DATASET, f"id bigint, {position_schema}")


def stored_count(snapshot: Snapshot) -> int:
    """Return the number of stored transactions, including archived ones."""
    return snapshot.state.get("stored_count", 0)


def add_ids(
    change: Change, new_ids: DataFrame, count: int, feed: Feed | None = None
) -> None:
    """Index exactly ``count`` new ids, and record their source positions if ``feed`` is traced."""
    change.state["stored_count"] = stored_count(change) + count
    change.append(
        IDS_DATASET, IdSet.of(new_ids, count).words, ID_LAYOUT, count // IDS_PER_WORD
    )
    if feed and feed.traced:
        change.append(
            ORIGINS_DATASET, new_ids.select("id", *feed.position), row_count=count
        )


def add_rows(
    change: Change, rows: DataFrame, row_count: int, name: str = ROWS_DATASET
) -> None:
    """Add calendar columns to about ``row_count`` timestamped records and write them by chunk.

    A small batch is hash-partitioned so that one task writes each chunk. A large batch is
    range-partitioned, which splits a skewed chunk or client across as many files as needed.
    """
    spark = change.store.spark
    estimated_tasks = estimate_write_tasks(change.store.spark, row_count)
    chunked_df = rows.select(
        *FIELDS_WITH_TIMESTAMP, chunk_start(F.col("date")).alias(CHUNK_COL)
    )
    base_tasks = min(parallelism(spark), SMALL_BATCH_TASKS)
    if row_count <= SMALL_BATCH_ROWS:
        repartitioned_df = chunked_df.repartition(
            max(1, min(base_tasks, row_count)), CHUNK_COL
        )
    else:
        repartitioned_df = chunked_df.repartitionByRange(
            max(base_tasks, estimated_tasks), *ROW_LAYOUT.sort_by
        )
    bloom_options = {_MERCHANT_NDV_OPTION: max(1, min(row_count, MERCHANTS_PER_FILE))}
    change.write(name, with_calendar(repartitioned_df), ROW_LAYOUT, **bloom_options)


def import_history(change: Change, history: DataFrame) -> None:
    """Import historical rows unchanged. Ids must be unique and both timestamps non-null."""
    rows = history.select(
        *(
            F.col(name).cast(TABLE_SCHEMA[name].dataType)
            for name in FIELDS_WITH_TIMESTAMP
        )
    )
    required_cols = [field.name for field in TABLE_SCHEMA if not field.nullable]
    all_ids = read_id_index(change).union(IdSet.of(rows.dropna(subset=required_cols)))
    row_count = rows.count()
    distinct_count, *_ = run_concurrently(
        change.store.spark,
        all_ids.size,
        partial(add_rows, change, rows, row_count),
        partial(add_ids, change, rows, row_count),
    )
    if distinct_count != stored_count(change):
        raise ValueError(
            f"the history needs unique ids and no nulls in {', '.join(required_cols)}"
        )


def quarantine_dataset_name(feed: Feed) -> str:
    """Return the name of a feed's quarantine dataset; each feed has its own schema."""
    return f"quarantine_{feed.name}"


def add_rejects(change: Change, feed: Feed, rejected: DataFrame) -> None:
    """Quarantine rows, recording the commit that rejected them in ``table_version``."""
    version = F.expr(f"{change.version + 1}L")
    change.append(
        quarantine_dataset_name(feed), rejected.withColumn("table_version", version)
    )


def insert_new(
    change: Change, screened: DataFrame, feed: Feed, clock: datetime | None = None
) -> LoadReport:
    """Insert the valid records with new ids, and quarantine the rest.

    If the processing timestamp column is missing, it is set to ``clock`` (default: now).
    """
    if PROCESSING_TS_COL not in screened.columns:
        screened = with_processing_timestamp(screened, clock)
    with admit(screened, feed.position, read_id_index(change)) as batch:
        accepted_count = batch.report.rows_written
        writes = []
        if accepted_count:
            writes.append(partial(add_rows, change, batch.accepted, accepted_count))
            writes.append(partial(add_ids, change, batch.new_ids, accepted_count, feed))
        if accepted_count < batch.report.rows_in:
            writes.append(partial(add_rejects, change, feed, batch.rejected))
        run_concurrently(change.store.spark, *writes)
        return batch.report


def parts_by_chunk(
    snapshot: Snapshot, name: str = ROWS_DATASET
) -> dict[str, list[str]]:
    """Return each non-empty chunk's folders, keyed by ``format_chunk_start``, oldest first."""
    chunks = defaultdict(list)
    for part in snapshot.parts(name):
        chunks[part.rpartition("=")[2]].append(part)
    return dict(sorted(chunks.items()))


def read_rows(snapshot: Snapshot, parts: Iterable[str] | None = None) -> DataFrame:
    """Read the stored columns and ``chunk_start``, optionally from only the given ``parts``."""
    return snapshot.read(ROWS_DATASET, CHUNKED_SCHEMA, parts)


def read_written_between(old_snapshot: Snapshot, new_snapshot: Snapshot) -> DataFrame:
    """Read the rows, new or rewritten, in the folders added between the two snapshots."""
    old_parts = set(old_snapshot.parts(ROWS_DATASET))
    return read_rows(
        new_snapshot,
        [part for part in new_snapshot.parts(ROWS_DATASET) if part not in old_parts],
    )


def read_inserted_between(old_snapshot: Snapshot, new_snapshot: Snapshot) -> DataFrame:
    """Read the live rows of ``new_snapshot`` whose ids are not in ``old_snapshot``."""
    rows = read_written_between(old_snapshot, new_snapshot)
    return rows.join(
        read_id_index(old_snapshot).among(rows, compute_id_footprint(rows)),
        "id",
        "left_anti",
    )


def read_rows_with_part(snapshot: Snapshot, *extra_fields: StructField) -> DataFrame:
    """Like ``read_rows``, but include each row's source ``part``, for jobs that rewrite parts."""
    rows = snapshot.read(
        ROWS_DATASET, StructType([*CHUNKED_SCHEMA.fields, *extra_fields, LOAD_FIELD])
    )
    chunk = F.col(CHUNK_COL).cast("string")
    part = F.concat(
        F.lit(f"{ROWS_DATASET}/load="), LOAD_FIELD.name, F.lit(f"/{CHUNK_COL}="), chunk
    )
    return rows.withColumn("part", part).drop(LOAD_FIELD.name)


def get_latest_rows(rows: DataFrame, n: int) -> DataFrame:
    """Return the latest ``n`` rows with their ``recency_rank``; each task emits at most ``n``."""
    sort_order = (F.desc("date"), F.desc("id"))
    rank = F.row_number().over(Window.orderBy(*sort_order)).alias("recency_rank")
    return rows.orderBy(*sort_order).limit(n).select(rank, "*")


class TransactionTable(Store):
    """A transactions table under a root folder. Every read sees one committed version."""

    @classmethod
    def create(
        cls, spark: SparkSession, root: str, history: DataFrame | None = None
    ) -> Self:
        """Create the table, optionally importing the rows of ``history`` unchanged."""
        table = cls(spark, root)
        change = table.begin()
        if change.version:
            raise FileExistsError(f"{root} already holds a table")
        change.state |= {
            "key": "id",
            "chunk_days": CHUNK_INTERVAL_DAYS,
            "text_limits": MAX_TEXT_LENGTHS,
        }
        if history is not None:
            import_history(change, history)
        change.commit()
        return table

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> Self:
        """Open an existing table."""
        if not cls.exists(spark, root):
            raise FileNotFoundError(f"{root} holds no table; create it first")
        return cls(spark, root)

    def load(
        self, rows: DataFrame, feed: Feed, clock: datetime | None = None
    ) -> LoadReport:
        """Validate a feed's transactions and insert the new ones. Stored rows are never updated."""
        change = self.begin()
        report = insert_new(
            change, feed.screen(rows).drop(PROCESSING_TS_COL), feed, clock
        )
        change.commit(entry=asdict(report))
        return report

    def read(self) -> DataFrame:
        """Read the live rows of the latest version."""
        return read_rows(self.snapshot())

    def written_since(self, version: int) -> DataFrame:
        """Read the rows in the folders written after ``version``."""
        return read_written_between(self.snapshot(version), self.snapshot())

    def quarantine(self, feed: Feed, schema: str | None = None) -> DataFrame:
        """Read a feed's rejected rows. Pass a ``schema`` if the quarantine may be empty."""
        return self.snapshot().read(quarantine_dataset_name(feed), schema)

    def register(self, view: str = "transactions") -> DataFrame:
        """Register the current version as a temporary view named ``view``.

        Also creates ``<view>_between(since, before)``, which reads a date range with chunk pruning.
        """
        rows = self.read()
        rows.createOrReplaceTempView(view)
        self.spark.sql(f"CREATE OR REPLACE TEMPORARY {_build_range_function_sql(view)}")
        return rows

    def publish(self, view: str = "transactions") -> None:
        """Like ``register``, but create a catalog view for all sessions, updated on each commit."""
        change = self.begin()
        change.state["view"] = view
        change.commit()
        self.spark.sql(f"CREATE OR REPLACE {_build_range_function_sql(view)}")

    def committed(self, snapshot: Snapshot) -> None:
        """Point the published view at the folders of the new version."""
        if view := snapshot.state.get("view"):
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {view} AS {_build_rows_sql(snapshot)}"
            )

    def sql(
        self, statement: str, view: str = "transactions", **parameters: object
    ) -> DataFrame:
        """Run SQL against the latest snapshot, isolated from concurrent writes."""
        self.register(view)
        return self.spark.sql(statement, args=parameters)

    def time_range(self, start: datetime, end: datetime) -> DataFrame:
        """Read rows with ``start <= date < end``, pruning other chunks before listing files."""
        snapshot = self.snapshot()
        first_chunk = format_chunk_start(start)
        last_chunk = format_chunk_start(max(start, end - end.resolution))
        chunks = parts_by_chunk(snapshot)
        overlapping_parts = [
            part
            for chunk in chunks
            if first_chunk <= chunk <= last_chunk
            for part in chunks[chunk]
        ]
        in_range = (F.col("date") >= wall_clock(start)) & (
            F.col("date") < wall_clock(end)
        )
        return read_rows(snapshot, overlapping_parts).filter(in_range)

    def latest(self, n: int) -> DataFrame:
        """Return the latest ``n`` rows, extending the scan to older chunks only as needed."""
        snapshot = self.snapshot()
        chunks, chunks_to_scan = list(parts_by_chunk(snapshot).values()), 1
        while True:
            rows = read_rows(
                snapshot, [part for parts in chunks[-chunks_to_scan:] for part in parts]
            )
            if chunks_to_scan >= len(chunks) or rows.count() >= n:
                return get_latest_rows(rows, n)
            chunks_to_scan *= 4

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> int:
        """Compact each chunk's small files and return the number of chunks rewritten.

        The files are replaced in one atomic commit, so an interruption loses no data.
        """
        change = self.begin()
        if compacted_count := compact_dataset(change, ROWS_DATASET, target_bytes):
            change.commit()
        return compacted_count


def _build_rows_sql(snapshot: Snapshot) -> str:
    """Build the SQL equivalent of ``read_rows``. Filters on the chunk prune files by path."""
    if not (parts := snapshot.parts(ROWS_DATASET)):
        null_cols = (
            f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
            for field in CHUNKED_SCHEMA
        )
        return f"SELECT {', '.join(null_cols)} WHERE false"
    chunk_expr = f"date(regexp_extract(_metadata.file_path, '.*/{CHUNK_COL}=([^/]+)'))"
    path_glob = snapshot.store.folder.path("{" + ",".join(parts) + "}")
    return f"SELECT {', '.join(TABLE_SCHEMA.names)}, {chunk_expr} AS {CHUNK_COL} FROM parquet.`{path_glob}`"


def _build_range_function_sql(view: str) -> str:
    return f"""
        FUNCTION {view}_between(since TIMESTAMP_NTZ, before TIMESTAMP_NTZ) RETURNS TABLE
        RETURN SELECT * FROM {view}
        WHERE date >= since AND date < before
          AND {CHUNK_COL} > date(since) - {CHUNK_INTERVAL_DAYS} AND {CHUNK_COL} < before
    """
