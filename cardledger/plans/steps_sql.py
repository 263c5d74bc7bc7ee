"""DuckDB SQL equivalents of the ``steps`` plans, using their default parameters."""

from cardledger.operators import records_sql as rules
from cardledger.operators.records_sql import (
    BATCH_RECORDS,
    CALENDAR_COLUMNS,
    EXPORT_RECORDS,
    MESSAGE_OBJECTS,
    MESSAGE_RECORDS,
    FIELD_LIST,
)
from cardledger.plans.audits import CHIP_TRUE_VALUES
from cardledger.plans.reads_sql import CLIENT_ROWS, MERCHANT_ROWS, LATEST_ROWS
from cardledger.schema import FIELDS, MAX_TEXT_LENGTHS


def _select_with_na_as_null(col_names) -> str:
    exprs = ", ".join(f"{rules.na_to_null(name)} AS {name}" for name in col_names)
    return f"SELECT row_no, {exprs} FROM export_rows"


def _select_export_column(col_name: str, exprs: str) -> str:
    return (
        f"SELECT *, {exprs} FROM (SELECT row_no, {col_name} AS cell FROM export_rows)"
    )


def _select_calendar_column(col_name: str) -> str:
    return f"SELECT id, date, {col_name} FROM (SELECT *, {CALENDAR_COLUMNS} FROM stored_txns)"


_VALIDATED_BATCHES = rules.validate_records(BATCH_RECORDS)

SCANNED_EXPORT = _select_with_na_as_null(FIELDS)

PARSED_IDS = _select_export_column("id", f"{rules.to_int('cell')} AS id")

PARSED_DATES = _select_export_column("date", f"{rules.to_date('cell')} AS date")

PARSED_AMOUNTS = _select_export_column("amount", f"{rules.to_amount('cell')} AS amount")

PARSED_FLAGS = _select_export_column(
    "use_chip",
    f"{rules.to_flag('cell')} AS default_flag,"
    f" {rules.normalise_label(rules.na_to_null('cell'))} IN {CHIP_TRUE_VALUES} AS mapped_flag",
)

TEXT_FIELDS = _select_with_na_as_null(MAX_TEXT_LENGTHS)

TYPED_RECORDS = (
    f"SELECT row_no, fault AS reject_reason, {FIELD_LIST} FROM ({EXPORT_RECORDS})"
)

PUBLISHED_MESSAGES = f"""
SELECT 0::BIGINT AS partition_no, row_no AS offset_no, id
FROM ({EXPORT_RECORDS}) WHERE fault IS NULL
"""

PAYLOAD_TEXTS = f"SELECT partition_no, offset_no, text FROM ({MESSAGE_OBJECTS})"

DECODED_FIELDS = f"""
SELECT partition_no, offset_no, {FIELD_LIST}, fault AS reject_reason
FROM ({MESSAGE_RECORDS})
"""

FLATTENED_MESSAGES = f"SELECT {FIELD_LIST} FROM ({MESSAGE_RECORDS}) WHERE fault IS NULL"

RECORDS_WITHOUT_NAN = f"SELECT row_no, {FIELD_LIST} FROM ({BATCH_RECORDS})"

REQUIRED_FIELD_CHECKS = """
SELECT row_no,
    CASE WHEN id IS NULL THEN 'null_id' WHEN date IS NULL THEN 'null_date' END AS reject_reason
FROM batch_rows
"""

SIZE_LIMIT_CHECKS = f"""
SELECT row_no,
    nullif(regexp_extract(violations, 'too_long_[a-z_]+|amount_overflow'), '') AS reject_reason
FROM ({_VALIDATED_BATCHES})
"""

CONFORMED_RECORDS = f"SELECT row_no, {FIELD_LIST} FROM ({_VALIDATED_BATCHES})"

NEW_UNIQUE_RECORDS = f"""
SELECT batch_id, row_no, {FIELD_LIST}
FROM ({rules.accepted(BATCH_RECORDS, "batch_id, row_no", filled=True)})
"""

STAMPED_ROWS = """
SELECT row_no, id, date, TIMESTAMP '2025-04-01' AS processing_timestamp FROM batch_rows
"""

FORMATTED_DATES = (
    "SELECT id, date, strftime(date, '%Y-%m-%d %H:%M:%S') AS text FROM stored_txns"
)

HOURS_OF_DAY = _select_calendar_column("hour_of_day")

DAYS_OF_WEEK = _select_calendar_column("day_of_week")

MONTHS_OF_YEAR = _select_calendar_column("month")

WRITTEN_CHUNKS = f"""
SELECT {rules.chunk_start_sql()} AS chunk_start, count(*) AS txn_count, {rules.total()} AS total_amount
FROM stored_txns GROUP BY chunk_start
"""

TABLE_ROWS_OF_CLIENT = f"SELECT *, {CALENDAR_COLUMNS} FROM ({CLIENT_ROWS})"

TABLE_ROWS_OF_MERCHANT = f"SELECT *, {CALENDAR_COLUMNS} FROM ({MERCHANT_ROWS})"

NEWEST_TABLE_ROWS = f"SELECT *, {CALENDAR_COLUMNS} FROM ({LATEST_ROWS})"
