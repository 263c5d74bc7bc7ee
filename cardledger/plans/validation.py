"""Dry-run ingestion validation on incoming data without loading it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.operators.admission import admit
from cardledger.operators.constraints import (
    bound_violations,
    conform_to_table,
    null_violations,
)
from cardledger.operators.feeds import EXPORT_FEED
from cardledger.operators.records import flatten_struct, from_fields, from_messages
from cardledger.schema import FIELDS, REJECT_REASON_COL, RECORD_COL
from cardledger.session import new_scratch_path
from cardledger.sources.csv_files import scan_file_contents
from cardledger.sources.datasets import load_dataset, load_export, load_messages


def validate_export(export: DataFrame, quarantine_path: str) -> DataFrame:
    """Quarantine and return rows an initial load would reject, with the first reject reason."""
    with admit(EXPORT_FEED.screen(export), EXPORT_FEED.position) as result:
        result.rejected.write.parquet(quarantine_path)
        return export.sparkSession.read.schema(result.rejected.schema).parquet(
            quarantine_path
        )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Return each message's partition, offset and fields; ``corrupt`` ones keep readable fields."""
    is_corrupt = F.col(REJECT_REASON_COL).isNotNull().alias("corrupt")
    return from_messages(messages).select(
        "partition_no", "offset_no", f"{RECORD_COL}.*", is_corrupt
    )


def list_violations(df: DataFrame) -> DataFrame:
    """Return each typed row's violations and conformed fields, with invalid values set to null."""
    violations = F.concat_ws(",", *null_violations(), *bound_violations())
    validated = from_fields(df).withColumn("violations", violations)
    return flatten_struct(conform_to_table(validated), keep=["row_no", "violations"])


def csv_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ten raw fields of every record in ``export_files``, using each file's own header."""
    files = load_dataset(spark, data_dir, "export_files").select("file_id", "content")
    return scan_file_contents(files).select(
        "file_id", "record_no", *FIELDS, "extra_cells"
    )


def export_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the export's rejected rows and return them with their raw id, date and amount."""
    export = load_export(spark, data_dir)
    rejected = validate_export(export, new_scratch_path(spark, "export-quarantine"))
    raw_cols = (F.col(name).alias(f"raw_{name}") for name in ("id", "date", "amount"))
    return rejected.select("row_no", REJECT_REASON_COL, *raw_cols)


def message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode ``topic_messages``, keeping the readable fields of corrupt messages for inspection."""
    return decode_messages(load_messages(spark, data_dir))


def constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all constraint violations for each row of ``batch_rows``, with its conformed values."""
    return list_violations(load_dataset(spark, data_dir, "batch_rows"))
