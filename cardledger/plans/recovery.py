"""Incident recovery: integrity checks, rejection reports, backfill planning and republishing."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardledger.functions.clock import chunk_start
from cardledger.functions.messages import encode_record
from cardledger.functions.money import total
from cardledger.operators.enrich import calendar_columns
from cardledger.operators.feeds import BATCH_FEED, EXPORT_FEED, MESSAGE_FEED
from cardledger.operators.ordered import SlicedWindow
from cardledger.plans.audits import find_id_gaps
from cardledger.schema import FIELDS, REJECT_REASON_COL, MAX_TEXT_LENGTHS
from cardledger.session import (
    repartition_small_scan,
    materialize_parquet,
    new_scratch_path,
)
from cardledger.sources.datasets import (
    filled_table,
    load_dataset,
    load_export,
    load_history,
    load_messages,
)
from cardledger.sources.table import (
    CHUNK_COL,
    TransactionTable,
    read_id_index,
    read_rows,
)
from cardledger.sources.topic import FolderTopic, Topic


def check_integrity(table: TransactionTable) -> DataFrame:
    """Count rows and violations of each constraint per chunk. A valid table has no violations.

    Unlike a database, Parquet does not enforce constraints. They hold only as long as this library
    is the sole writer, which this check confirms.
    """
    snapshot = table.snapshot()
    calendar_mismatches = [
        ~F.col(name).eqNullSafe(value) for name, value in calendar_columns().items()
    ]
    length_violations = [
        F.length(name) > limit for name, limit in MAX_TEXT_LENGTHS.items()
    ]
    row_violations = {
        "wrong_chunk": ~chunk_start(F.col("date")).eqNullSafe(F.col(CHUNK_COL)),
        "wrong_calendar": reduce(or_, calendar_mismatches),
        "overlong_text": reduce(or_, length_violations),
    }
    id_stats = read_rows(snapshot).groupBy("id", CHUNK_COL)
    id_stats = id_stats.agg(
        F.count("*").alias("rows"),
        *(F.count_if(cond).alias(name) for name, cond in row_violations.items())
    )
    # There is now one row per id and chunk. Index entries are unioned in with null chunk and count.
    id_window = Window.partitionBy("id")
    row_count = F.col("rows")
    indexed_ids = read_id_index(snapshot).ids()
    counts = id_stats.unionByName(indexed_ids, allowMissingColumns=True).withColumns(
        {
            "repeated_id": F.when(
                F.sum(row_count).over(id_window) > 1, row_count
            ).otherwise(0),
            "unindexed_id": F.when(
                F.bool_or(row_count.isNull()).over(id_window), 0
            ).otherwise(row_count),
        }
    )
    violation_sums = (
        F.sum(name).alias(name)
        for name in ("repeated_id", "unindexed_id", *row_violations)
    )
    return (
        counts.filter(row_count > 0)
        .groupBy(CHUNK_COL)
        .agg(F.sum(row_count).alias("txn_count"), *violation_sums)
    )


def count_daily_rejections(messages: DataFrame) -> DataFrame:
    """Count invalid messages by arrival day and reason, with their share of the day's messages."""
    day = F.col("appended_at").cast("date").alias("day")
    counts = MESSAGE_FEED.screen(messages).groupBy(day, REJECT_REASON_COL)
    counts = counts.agg(
        F.count("*").alias("message_count"), F.min("appended_at").alias("first_seen")
    )
    daily_total = F.sum("message_count").over(Window.partitionBy("day"))
    shares = counts.withColumn("day_share", F.col("message_count") / daily_total)
    return shares.filter(F.isnotnull(REJECT_REASON_COL))


def plan_gap_recovery(txns: DataFrame, export: DataFrame) -> DataFrame:
    """Return the count and total amount of export records that can backfill each id gap.

    Export ids are sorted together with the gaps, so each is compared only to the preceding gap.
    """
    export_records = EXPORT_FEED.first_versions(export)
    gap = F.struct("first_missing", "last_missing", "missing_count").alias("gap")
    gaps_and_records = materialize_parquet(
        find_id_gaps(txns)
        .select(F.col("first_missing").alias("id"), gap)
        .unionByName(export_records.select("id", "amount"), allowMissingColumns=True)
        .withColumn("is_offer", F.isnull("gap")),
        "gap-marks",
    )
    id_window = SlicedWindow(gaps_and_records, [], ["id", "is_offer"])
    with_preceding_gap = id_window.look_back(
        gaps_and_records, latest={"open": F.col("gap")}
    )
    fills_gap = F.col("is_offer") & (F.col("id") <= F.col("open.last_missing"))
    return (
        with_preceding_gap.filter(fills_gap | ~F.col("is_offer"))
        .groupBy(F.coalesce("gap", "open").alias("gap"))
        .agg(
            F.count_if("is_offer").alias("offered_count"),
            total().alias("offered_amount"),
        )
        .select("gap.*", "offered_count", "offered_amount")
    )


def republish(txns: DataFrame, topic: Topic) -> None:
    """Republish stored transactions to a topic in id order, using the producer's wire format."""
    message = encode_record(F.struct(*FIELDS)).alias("value")
    topic.publish(txns.select(F.col("id").alias("offset_no"), message))


def table_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``batch_rows`` into the populated table and count constraint violations per chunk."""
    table = filled_table(spark, data_dir)
    table.load(load_dataset(spark, data_dir, "batch_rows"), BATCH_FEED)
    return check_integrity(table)


def reject_reasons_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid ``topic_messages`` by day and reason to show when producer errors began."""
    return count_daily_rejections(load_messages(spark, data_dir))


def gap_recovery_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each id gap a backfill from the export would restore."""
    return plan_gap_recovery(
        load_history(spark, data_dir), load_export(spark, data_dir)
    )


def table_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a lost topic from stored transactions and return the rows a consumer would store."""
    topic = FolderTopic(spark, new_scratch_path(spark, "republished"))
    republish(repartition_small_scan(load_history(spark, data_dir), "id"), topic)
    return MESSAGE_FEED.storable(topic.read()).select(*FIELDS)
