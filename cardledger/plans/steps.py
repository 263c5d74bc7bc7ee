"""Run each ingestion step in isolation on a full input table to inspect its effect on a feed."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.functions import cells, clock, messages
from cardledger.functions.money import total
from cardledger.operators.admission import deduplicate_by_id
from cardledger.operators.constraints import (
    check_bounds,
    check_not_null,
    conform_to_table,
)
from cardledger.operators.enrich import with_calendar, with_processing_timestamp
from cardledger.operators.feeds import BATCH_FEED
from cardledger.operators.records import (
    flatten_struct,
    from_cells,
    from_fields,
    from_messages,
)
from cardledger.plans.audits import CHIP_TRUE_VALUES
from cardledger.plans.loading import export_as_csv, publish_export
from cardledger.plans.reads import filter_by_client, filter_by_merchant
from cardledger.schema import (
    FIELDS,
    REJECT_REASON_COL,
    RECORD_COL,
    TABLE_COLUMNS,
    MAX_TEXT_LENGTHS,
)
from cardledger.session import new_scratch_path
from cardledger.sources.csv_files import read_export
from cardledger.sources.datasets import (
    filled_table,
    load_dataset,
    load_export,
    load_history,
    load_messages,
    get_table_for_reading,
)
from cardledger.sources.sql_table import SqlTable
from cardledger.sources.table import CHUNK_COL
from cardledger.sources.topic import FolderTopic


def _transform_export_column(
    spark: SparkSession, data_dir: str, col_name: str, **exprs: Column
) -> DataFrame:
    export = load_dataset(spark, data_dir, "export_rows")
    return export.select("row_no", F.col(col_name).alias("cell")).withColumns(exprs)


def _load_batch_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return from_fields(load_dataset(spark, data_dir, "batch_rows"))


def _transform_stored_date(
    spark: SparkSession, data_dir: str, **exprs: Column
) -> DataFrame:
    return load_history(spark, data_dir).select("id", "date").withColumns(exprs)


def scanned_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the export from CSV as ten string fields, with nulls for missing values."""
    return read_export(spark, export_as_csv(spark, data_dir), "row_no").select(
        "row_no", *FIELDS
    )


def parsed_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw id in the export with its parsed integer value."""
    return _transform_export_column(
        spark, data_dir, "id", id=cells.to_int(F.col("cell"))
    )


def parsed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw date in the export with its parsed timezone-naive timestamp."""
    return _transform_export_column(
        spark, data_dir, "date", date=cells.parse_timestamp(F.col("cell"))
    )


def parsed_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw amount in the export with its parsed numeric value."""
    return _transform_export_column(
        spark, data_dir, "amount", amount=cells.parse_currency(F.col("cell"))
    )


def parsed_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the export's ``use_chip`` values with both the default rule and a label list."""
    default = cells.to_flag(F.col("cell"))
    mapped = cells.to_flag(F.col("cell"), CHIP_TRUE_VALUES)
    return _transform_export_column(
        spark, data_dir, "use_chip", default_flag=default, mapped_flag=mapped
    )


def text_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six text fields of each export row."""
    text_cols = (cells.to_text(F.col(name)).alias(name) for name in MAX_TEXT_LENGTHS)
    return load_dataset(spark, data_dir, "export_rows").select("row_no", *text_cols)


def typed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each export row into a typed record, with a reject reason if parsing fails."""
    records = from_cells(load_export(spark, data_dir))
    return flatten_struct(records, keep=["row_no", REJECT_REASON_COL])


def encoded_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each row of ``batch_rows`` to a JSON message string."""
    message = messages.encode_record(F.struct(*FIELDS)).cast("string").alias("message")
    return load_dataset(spark, data_dir, "batch_rows").select("row_no", message)


def published_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the export to a new topic and return each message's partition, offset and id."""
    run_dir = new_scratch_path(spark, "publish")
    topic = FolderTopic(spark, f"{run_dir}/topic")
    publish_export(load_export(spark, data_dir), topic, f"{run_dir}/unreadable")
    return from_messages(topic.read()).select(
        "partition_no", "offset_no", f"{RECORD_COL}.id"
    )


def payload_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message payload to a string, or null if it is not valid UTF-8."""
    text = messages.payload_to_text(F.col("value")).alias("text")
    return load_dataset(spark, data_dir, "topic_messages").select(
        "partition_no", "offset_no", text
    )


def decoded_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message into its ten fields, with a reject reason if it is corrupt."""
    decoded = from_messages(load_messages(spark, data_dir))
    return decoded.select(
        "partition_no", "offset_no", f"{RECORD_COL}.*", REJECT_REASON_COL
    )


def flattened_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten successfully decoded messages into ten columns, dropping the message envelope."""
    decoded = from_messages(load_messages(spark, data_dir))
    return flatten_struct(decoded.filter(F.isnull(REJECT_REASON_COL)))


def records_without_nan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace ``nan`` strings and NaN amounts in ``batch_rows`` with null."""
    return flatten_struct(_load_batch_records(spark, data_dir), keep=["row_no"])


def required_field_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the first missing required field, if any, for each row of ``batch_rows``."""
    return check_not_null(_load_batch_records(spark, data_dir)).select(
        "row_no", REJECT_REASON_COL
    )


def size_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the first size limit violation, if any, for each row of ``batch_rows``."""
    return check_bounds(_load_batch_records(spark, data_dir)).select(
        "row_no", REJECT_REASON_COL
    )


def conformed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast ``batch_rows`` to the table's column types, nulling values that do not fit."""
    return flatten_struct(
        conform_to_table(_load_batch_records(spark, data_dir)), keep=["row_no"]
    )


def new_unique_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first valid row per id in ``batch_rows``, excluding ids already stored."""
    validated = BATCH_FEED.screen(load_dataset(spark, data_dir, "batch_rows"))
    accepted = deduplicate_by_id(
        validated, BATCH_FEED.position, load_history(spark, data_dir)
    ).ok
    return accepted.select(*BATCH_FEED.position, *FIELDS)


def stamped_rows(
    spark: SparkSession, data_dir: str, now: datetime | None = datetime(2025, 4, 1)
) -> DataFrame:
    """Add ``now`` to ``batch_rows`` as the processing timestamp; None uses the current time."""
    df = load_dataset(spark, data_dir, "batch_rows").select("row_no", "id", "date")
    return with_processing_timestamp(df, now)


def formatted_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each stored transaction's date using the message timestamp format."""
    return _transform_stored_date(
        spark, data_dir, text=clock.format_timestamp(F.col("date"))
    )


def hours_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the hour of day from each stored transaction."""
    return _transform_stored_date(
        spark, data_dir, hour_of_day=clock.hour_of_day(F.col("date"))
    )


def days_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the day of week from each stored transaction."""
    return _transform_stored_date(
        spark, data_dir, day_of_week=clock.day_of_week(F.col("date"))
    )


def months_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the month from each stored transaction."""
    return _transform_stored_date(
        spark, data_dir, month=clock.month_of_year(F.col("date"))
    )


def written_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write stored transactions to a chunked table and return each chunk's row count and total."""
    chunks = filled_table(spark, data_dir).read().groupBy(CHUNK_COL)
    return chunks.agg(F.count("*").alias("txn_count"), total().alias("total_amount"))


def table_rows_of_client(
    spark: SparkSession, data_dir: str, client_id: str = "7"
) -> DataFrame:
    """Read one client's rows from the table, whose files are sorted by client."""
    return filter_by_client(
        get_table_for_reading(spark, data_dir).read(), client_id
    ).select(*TABLE_COLUMNS)


def table_rows_of_merchant(
    spark: SparkSession, data_dir: str, merchant_id: str = "42"
) -> DataFrame:
    """Read one merchant's rows from the table, whose files support data skipping by merchant."""
    return filter_by_merchant(
        get_table_for_reading(spark, data_dir).read(), merchant_id
    ).select(*TABLE_COLUMNS)


def newest_table_rows(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Return the table's latest ``n`` rows, scanning only the most recent chunks."""
    return get_table_for_reading(spark, data_dir).latest(n).drop(CHUNK_COL)


def rows_through_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk append the accepted rows of ``batch_rows`` to a new SQL table and read them back."""
    validated = BATCH_FEED.screen(load_dataset(spark, data_dir, "batch_rows"))
    accepted = deduplicate_by_id(validated, BATCH_FEED.position).ok
    target = SqlTable.from_settings(spark)
    target.create()
    target.append(with_calendar(with_processing_timestamp(accepted)))
    return target.read().drop("processing_timestamp")
