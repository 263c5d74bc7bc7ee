"""Load the entry points' input tables, each stored as ``<name>.parquet`` in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from cardledger.operators.feeds import EXPORT_FEED, MESSAGE_FEED
from cardledger.schema import FIELDS, FIELDS_WITH_TIMESTAMP, TABLE_SCHEMA
from cardledger.session import (
    repartition_small_scan,
    new_scratch_path,
    apply_tuning_defaults,
)
from cardledger.sources.table import TransactionTable
from cardledger.sources.topic import MESSAGE_SCHEMA


def _transaction_fields_ddl(**type_overrides: str) -> str:
    stored_types = {name: TABLE_SCHEMA[name].dataType.simpleString() for name in FIELDS}
    return ", ".join(
        f"{name} {data_type}"
        for name, data_type in (stored_types | type_overrides).items()
    )


INPUT_SCHEMAS = {
    "stored_txns": f"{_transaction_fields_ddl()}, processing_timestamp timestamp_ntz",
    "export_rows": f"row_no bigint, {_transaction_fields_ddl(**dict.fromkeys(FIELDS, 'string'))}, note string",
    "export_files": "file_id bigint, file_name string, landed_at timestamp_ntz, content string",
    "topic_messages": MESSAGE_SCHEMA,
    "batch_rows": f"row_no bigint, batch_id bigint, {_transaction_fields_ddl(amount='double')}",
    "chunk_rows": (
        f"row_no bigint, chunk_start date, {_transaction_fields_ddl()}, processing_timestamp timestamp_ntz,"
        " hour_of_day int, day_of_week int, month int"
    ),
    "fraud_labels": "id bigint, labelled_at timestamp_ntz, is_fraud boolean",
    "read_requests": (
        "request_id bigint, key_kind string, key_value string, from_date timestamp_ntz,"
        " to_date timestamp_ntz"
    ),
}


def load_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    apply_tuning_defaults(spark)
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def load_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``topic_messages``, repartitioning if needed so decoding uses all cores."""
    return repartition_small_scan(
        load_dataset(spark, data_dir, "topic_messages"), *MESSAGE_FEED.position
    )


def load_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``export_rows``, repartitioning if needed so parsing uses all cores."""
    return repartition_small_scan(
        load_dataset(spark, data_dir, "export_rows"), *EXPORT_FEED.position
    )


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load transactions from ``stored_txns``, or the current rows if ``data_dir`` is a table."""
    if TransactionTable.exists(spark, data_dir):
        return TransactionTable(spark, data_dir).read().select(*FIELDS_WITH_TIMESTAMP)
    return load_dataset(spark, data_dir, "stored_txns")


def create_empty_table(spark: SparkSession) -> TransactionTable:
    """Create an empty table in the shared scratch folder."""
    return TransactionTable.create(spark, new_scratch_path(spark, "table"))


def filled_table(spark: SparkSession, data_dir: str) -> TransactionTable:
    """Create a table in the shared scratch folder, seeded with the stored transactions."""
    history = load_history(spark, data_dir)
    return TransactionTable.create(spark, new_scratch_path(spark, "table"), history)


def get_table_for_reading(spark: SparkSession, data_dir: str) -> TransactionTable:
    """Open ``data_dir`` if it is a table, else fall back to ``filled_table``. For read-only jobs."""
    if TransactionTable.exists(spark, data_dir):
        return TransactionTable(spark, data_dir)
    return filled_table(spark, data_dir)
