"""Ingestion audits for missing, duplicate, mismatched and late-arriving records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardledger.functions import messages
from cardledger.functions.cells import nullify_na, to_flag
from cardledger.functions.clock import month_index, month_start, second_number
from cardledger.functions.money import total
from cardledger.functions.text import normalize_label
from cardledger.operators.feeds import EXPORT_FEED
from cardledger.operators.ordered import compute_exact_quantiles, with_previous_row
from cardledger.schema import FIELDS
from cardledger.session import checkpoint_df
from cardledger.sources.datasets import (
    load_dataset,
    load_export,
    load_history,
    load_messages,
)

RECONCILED_FIELDS = ("date", "client_id", "card_id", "amount", "merchant_id")
CHIP_TRUE_VALUES = ("true", "1", "1.0", "yes", "chip")
GAP_BLOCK_BITS = 12


def reconcile_export(export: DataFrame, txns: DataFrame) -> DataFrame:
    """Label each valid export id ``absent``, ``same`` or ``different`` against the stored rows."""
    exported = EXPORT_FEED.first_versions(export)
    stored = txns.select("id", F.struct(*RECONCILED_FIELDS).alias("stored"))
    mismatches = [
        F.when(~F.col(c).eqNullSafe(F.col("stored")[c]), c) for c in RECONCILED_FIELDS
    ]
    diff_fields = F.concat_ws(",", *mismatches)
    status = (
        F.when(F.isnull("stored"), "absent")
        .when(diff_fields == "", "same")
        .otherwise("different")
    )
    return exported.join(stored, "id", "left").select(
        "id",
        status.alias("status"),
        F.when(status == "different", diff_fields).alias("differing"),
        F.col("amount").alias("export_amount"),
        F.col("stored.amount").alias("stored_amount"),
    )


def find_id_gaps(txns: DataFrame) -> DataFrame:
    """Find ranges of missing ids, with the surrounding dates that bound the period to replay.

    Ids are unique, so each id block is a small window partition. Only ids missing an adjacent id
    within their block need to be ordered globally.
    """
    window = Window.partitionBy(F.shiftright("id", GAP_BLOCK_BITS)).orderBy("id")
    has_lower = (
        (F.col("id") - F.lag("id").over(window)).eqNullSafe(1).alias("has_lower")
    )
    has_higher = (
        (F.lead("id").over(window) - F.col("id")).eqNullSafe(1).alias("has_higher")
    )
    flagged = txns.select("id", "date", has_lower, has_higher)
    boundaries = checkpoint_df(flagged.filter("NOT (has_lower AND has_higher)"))
    with_previous = with_previous_row(boundaries, [], ["id"], ["id", "date"])
    gap_start = F.col("previous.id") + 1
    gap_end = F.col("id") - 1
    return with_previous.filter(~F.col("has_lower") & (gap_start < F.col("id"))).select(
        gap_start.alias("first_missing"),
        gap_end.alias("last_missing"),
        F.try_subtract("id", gap_start).alias("missing_count"),
        F.col("previous.date").alias("date_before"),
        F.col("date").alias("date_after"),
    )


def audit_duplicate_ids(batches: DataFrame, txns: DataFrame) -> DataFrame:
    """Report ids that would violate the primary key. One version means a harmless redelivery."""
    versions = (
        batches.filter(F.isnotnull("id"))
        .groupBy(*FIELDS)
        .agg(
            F.count("*").alias("copies"),
            F.min("batch_id").alias("first_batch"),
            F.max("batch_id").alias("last_batch"),
        )
    )
    id_stats = versions.groupBy("id").agg(
        F.sum("copies").alias("copies"),
        F.count("*").alias("versions"),
        F.min("first_batch").alias("first_batch"),
        F.max("last_batch").alias("last_batch"),
        F.min("date").alias("earliest"),
        F.max("date").alias("latest"),
    )
    stored = txns.select("id", F.col("date").alias("stored_date"))
    same_date = F.least("earliest", "stored_date").eqNullSafe(
        F.greatest("latest", "stored_date")
    )
    return (
        id_stats.join(stored, "id", "left")
        .withColumns(
            {"already_stored": F.isnotnull("stored_date"), "date_conflict": ~same_date}
        )
        .filter((F.col("copies") > 1) | F.col("already_stored"))
        .drop("earliest", "latest", "stored_date")
    )


def profile_columns(export: DataFrame, columns: Sequence[str] = FIELDS) -> DataFrame:
    """Profile each raw column: missing, present and exact distinct counts, max length and mode."""
    cells = export.unpivot([], list(columns), "column_name", "cell")
    value_counts = cells.groupBy(
        "column_name", nullify_na(F.col("cell")).alias("value")
    ).count()
    placeholder_rows = export.sparkSession.range(1).select(
        F.explode(F.lit(list(columns))), F.lit(None), F.lit(0)
    )
    is_present = F.isnotnull("value")
    count = F.col("count")
    return (
        value_counts.union(placeholder_rows)
        .groupBy("column_name")
        .agg(
            F.sum(F.when(is_present, 0).otherwise(count)).alias("missing_count"),
            F.sum(F.when(is_present, count).otherwise(0)).alias("present_count"),
            F.count("value").alias("distinct_count"),
            F.max(F.length("value")).alias("max_length"),
            F.min_by("value", F.when(is_present, F.struct(-count, "value"))).alias(
                "top_value"
            ),
            F.max(F.when(is_present, count).otherwise(0)).alias("top_count"),
        )
    )


def audit_chip_labels(
    export: DataFrame, true_values: Sequence[str] = CHIP_TRUE_VALUES
) -> DataFrame:
    """Compare how each normalized ``use_chip`` label parses by default and with ``true_values``."""
    raw_label = F.col("use_chip")
    return (
        export.groupBy(raw_label)
        .count()
        .groupBy(normalize_label(nullify_na(raw_label)).alias("spelling"))
        .agg(
            F.sum("count").alias("row_count"),
            F.bool_and(to_flag(raw_label)).alias("default_flag"),
            F.bool_and(to_flag(raw_label, true_values)).alias("mapped_flag"),
        )
    )


def find_schema_drift(topic_messages: DataFrame) -> DataFrame:
    """Count messages per top-level field name and JSON type, with first and last seen times."""
    text, pieces = F.col("text"), F.col("pieces")
    plain = messages.is_plain(pieces)
    entries = F.when(plain, messages.get_plain_entries(pieces)).otherwise(
        F.col("parsed_entries")
    )
    parsed = (
        topic_messages.withColumn("text", messages.payload_to_text(F.col("value")))
        .withColumn("pieces", messages.split_plain(text))
        .withColumn("parsed", messages.parse_all_fields(F.when(~plain, text)))
        .withColumn("fields", messages.extract_single_object(F.col("parsed")))
        .withColumn("parsed_entries", _deduplicate_map_entries(F.col("fields")))
    )
    field_stats = (
        parsed.select("appended_at", F.inline(entries))
        .groupBy("key", messages.token_type(F.col("value")).alias("json_type"))
        .agg(
            F.count("*").alias("message_count"),
            F.min("appended_at").alias("first_seen"),
            F.max("appended_at").alias("last_seen"),
        )
    )
    field_name = messages.token_to_text(F.col("key"))
    return field_stats.select(
        field_name.alias("field_name"),
        "json_type",
        field_name.isin(*FIELDS).alias("expected"),
        "message_count",
        "first_seen",
        "last_seen",
    )


def _deduplicate_map_entries(fields: Column) -> Column:
    """Return the last entry for each key, since a parsed map retains duplicate keys."""
    keys = F.map_keys(fields)
    entries = F.map_entries(fields)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~F.array_contains(F.slice(keys, index + 2, F.size(keys)), entry["key"])

    has_duplicates = F.size(F.array_distinct(keys)) < F.size(keys)
    return F.when(has_duplicates, F.filter(entries, is_last_occurrence)).otherwise(
        entries
    )


def audit_offsets(topic_messages: DataFrame) -> DataFrame:
    """Report the retained offset range, size and missing offsets of each topic partition.

    To avoid sorting a partition, offsets are packed into 64-bit bitmap words before the shuffle.
    A run of consecutive offsets starts at every set bit that follows an unset bit.
    """
    bitmaps = topic_messages.groupBy(
        "partition_no", F.shiftright("offset_no", 6).alias("word")
    ).agg(
        F.bit_or(F.expr("shiftleft(1L, int(offset_no & 63))")).alias("bits"),
        F.min("offset_no").alias("low"),
        F.max("offset_no").alias("high"),
        F.sum(F.coalesce(F.length("value"), F.lit(0))).alias("bytes"),
        F.max("appended_at").alias("appended_at"),
    )
    # A run spanning two words is counted twice. Detect it by an offset on each side of the boundary.
    boundary_crossings = (
        topic_messages.filter(F.pmod("offset_no", F.lit(64)).isin(0, 63))
        .groupBy("partition_no", F.shiftright(F.col("offset_no") + 1, 6))
        .count()
        .groupBy("partition_no")
        .agg(F.count_if(F.col("count") == 2).alias("crossings"))
    )
    bits = F.col("bits")
    partition_stats = bitmaps.groupBy("partition_no").agg(
        F.min("low").alias("first_offset"),
        (F.max("high") + 1).alias("next_offset"),
        F.sum(F.bit_count(bits)).alias("message_count"),
        F.sum(F.bit_count(bits.bitwiseAND(F.bitwise_not(F.shiftleft(bits, 1))))).alias(
            "runs"
        ),
        F.sum("bytes").alias("total_bytes"),
        F.max("appended_at").alias("last_appended_at"),
    )
    expected_count = F.col("next_offset") - F.col("first_offset")
    return partition_stats.join(boundary_crossings, "partition_no", "left").select(
        "partition_no",
        "first_offset",
        "next_offset",
        "message_count",
        (expected_count - F.col("message_count")).alias("missing_offsets"),
        (F.col("runs") - F.coalesce("crossings", F.lit(0)) - 1).alias("gap_count"),
        "total_bytes",
        "last_appended_at",
    )


def compute_daily_ingestion_lag(txns: DataFrame) -> DataFrame:
    """Compute batch sizes and exact quantiles of ingestion lag in seconds per processing day."""
    processed_at = F.col("processing_timestamp")
    lags = txns.select(
        processed_at,
        processed_at.cast("date").alias("day"),
        (second_number(processed_at) - second_number(F.col("date"))).alias("lag"),
    )
    batch_stats = lags.groupBy("day", processed_at).agg(
        F.count("*").alias("rows"),
        F.max("lag").alias("lag_max"),
        F.count_if(F.col("lag") < 0).alias("early"),
    )
    daily_stats = batch_stats.groupBy("day").agg(
        F.sum("rows").alias("txn_count"),
        F.count("*").alias("batch_count"),
        F.max("rows").alias("largest_batch"),
        F.max("lag_max").alias("lag_max"),
        F.sum("early").alias("early_count"),
    )
    quantiles = {"lag_p50": 0.5, "lag_p95": 0.95, "lag_p99": 0.99}
    return daily_stats.join(
        compute_exact_quantiles(lags, ["day"], "lag", quantiles), "day"
    ).select(
        "day",
        "txn_count",
        "batch_count",
        "largest_batch",
        *quantiles,
        "lag_max",
        "early_count"
    )


def find_restated_months(txns: DataFrame) -> DataFrame:
    """Return month-end and final totals for merchant months restated by late-arriving rows."""
    is_on_time = month_index(F.col("processing_timestamp")) <= month_index(
        F.col("date")
    )
    monthly = txns.groupBy(
        "merchant_id", month_start(F.col("date")).alias("month_start")
    ).agg(
        F.count_if(is_on_time).alias("closed_count"),
        total(F.when(is_on_time, F.col("amount"))).alias("closed_amount"),
        F.count("*").alias("final_count"),
        total().alias("final_amount"),
        F.max("processing_timestamp").alias("settled_at"),
    )
    return monthly.filter(F.col("closed_count") < F.col("final_count"))


def export_table_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile ``export_rows`` with stored transactions to find missing or mismatched records."""
    return reconcile_export(load_export(spark, data_dir), load_history(spark, data_dir))


def id_gap_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the id gaps left by failed writes, and the time ranges to replay."""
    return find_id_gaps(load_history(spark, data_dir))


def repeated_id_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys in ``batch_rows``: redelivered, conflicting or already stored."""
    batches = load_dataset(spark, data_dir, "batch_rows")
    return audit_duplicate_ids(batches, load_history(spark, data_dir))


def export_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw columns of ``export_rows`` to check data quality before loading."""
    return profile_columns(load_dataset(spark, data_dir, "export_rows"))


def chip_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which chip labels in ``export_rows`` the default rule would wrongly parse as true."""
    return audit_chip_labels(load_dataset(spark, data_dir, "export_rows"))


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find new, renamed and wrongly typed fields in ``topic_messages``, and when they appeared."""
    return find_schema_drift(load_messages(spark, data_dir))


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and missing offsets of each ``topic_messages`` partition before a replay."""
    return audit_offsets(load_dataset(spark, data_dir, "topic_messages"))


def ingest_lag_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily ingestion lag (event time to processing time) and batch sizes."""
    return compute_daily_ingestion_lag(load_history(spark, data_dir))


def month_close_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each merchant's month-end totals with the totals including late-arriving rows."""
    return find_restated_months(load_history(spark, data_dir))
