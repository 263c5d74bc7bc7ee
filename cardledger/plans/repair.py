"""Repair table constraint violations caused by unvalidated loads."""

from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from cardledger.functions.clock import chunk_start
from cardledger.operators.admission import LoadReport, admit
from cardledger.operators.enrich import calendar_columns
from cardledger.operators.feeds import Feed
from cardledger.operators.records import from_fields
from cardledger.plans.maintenance import ARCHIVE_DATASET
from cardledger.schema import FIELDS, REJECT_REASON_COL, RECORD_COL, PROCESSING_TS_COL
from cardledger.session import parallelism, run_concurrently
from cardledger.sources.datasets import create_empty_table, load_dataset
from cardledger.sources.store import Change
from cardledger.sources.table import (
    CHUNK_COL,
    IDS_DATASET,
    ROW_LAYOUT,
    ROWS_DATASET,
    TransactionTable,
    add_ids,
    add_rejects,
    add_rows,
    read_rows_with_part,
    stored_count,
)

# Optional row number column that breaks ties between rows with the same processing timestamp.
ROW_NO_FIELD = StructField("row_no", LongType())
TABLE_ROWS_FEED = Feed(
    "table_rows", (PROCESSING_TS_COL, ROW_NO_FIELD.name, "part", "place"), from_fields
)


def repair_table(table: TransactionTable) -> LoadReport | None:
    """Deduplicate by id, keeping the first valid row written, normalized and in the correct chunk.

    Other rows go unchanged to the quarantine of ``TABLE_ROWS_FEED``. Only part directories with
    violations are rewritten, and the id index is rebuilt in the same commit. Returns the load
    report, or None if the table is already valid and was left unchanged.
    """
    change = table.begin()
    rows = read_rows_with_part(change, ROW_NO_FIELD).withColumn(
        "place", F.monotonically_increasing_id()
    )
    null_ts_reason = F.when(F.isnull(PROCESSING_TS_COL), f"null_{PROCESSING_TS_COL}")
    validated = TABLE_ROWS_FEED.screen(rows).withColumn(
        REJECT_REASON_COL, F.coalesce(REJECT_REASON_COL, null_ts_reason)
    )
    expected = calendar_columns() | {CHUNK_COL: chunk_start(F.col("date"))}
    expected |= {name: F.col(RECORD_COL)[name] for name in FIELDS}
    mismatched = validated.filter(
        ~F.struct(*expected).eqNullSafe(F.struct(*expected.values()))
    )

    with admit(validated, TABLE_ROWS_FEED.position) as batch:
        affected_parts = mismatched.select("part").union(batch.rejected.select("part"))
        parts = [row.part for row in affected_parts.distinct().collect()]
        archived_ids = change.read(ARCHIVE_DATASET, "id bigint")
        id_count = batch.report.rows_written + archived_ids.count()
        if not parts and id_count == stored_count(change):
            return None
        rows_to_rewrite = batch.accepted.filter(F.col("part").isin(parts))
        run_concurrently(
            table.spark,
            lambda: add_rows(change, rows_to_rewrite, rows_to_rewrite.count()),
            partial(
                add_rejects,
                change,
                TABLE_ROWS_FEED,
                batch.rejected.drop("part", "place"),
            ),
            partial(
                _replace_index,
                change,
                batch.new_ids.select("id").union(archived_ids),
                id_count,
            ),
        )
    change.drop(parts)
    change.commit(entry=asdict(batch.report))
    return batch.report


def _replace_index(change: Change, ids: DataFrame, count: int) -> None:
    change.drop(change.parts(IDS_DATASET))
    change.state["stored_count"] = 0
    add_ids(change, ids, count)


def write_unvalidated_rows(table: TransactionTable, rows: DataFrame) -> None:
    """Write another table's rows without validation, partitioned by their existing chunk column."""
    change = table.begin()
    repartitioned = rows.repartitionByRange(
        parallelism(table.spark), *ROW_LAYOUT.sort_by, ROW_NO_FIELD.name
    )
    change.write(ROWS_DATASET, repartitioned, ROW_LAYOUT)
    change.commit()


def damaged_table_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``chunk_rows`` to a new table without validation, repair it and return its rows."""
    table = create_empty_table(spark)
    write_unvalidated_rows(table, load_dataset(spark, data_dir, "chunk_rows"))
    repair_table(table)
    return table.read()
