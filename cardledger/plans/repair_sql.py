"""DuckDB SQL equivalent of the ``repair`` plan."""

from cardledger.operators.records_sql import (
    CALENDAR_COLUMNS,
    FIELD_LIST,
    accepted,
    chunk_start_sql,
    nullify_nan,
)

_STORED_RECORDS = nullify_nan("""
SELECT * EXCLUDE (chunk_start, hour_of_day, day_of_week, month) REPLACE (amount::DOUBLE AS amount),
    CASE WHEN processing_timestamp IS NULL THEN 'null_processing_timestamp' END AS fault
FROM chunk_rows
""")

REPAIRED_TABLE = f"""
SELECT {FIELD_LIST}, processing_timestamp, {CALENDAR_COLUMNS}, {chunk_start_sql()} AS chunk_start
FROM ({accepted(_STORED_RECORDS, "processing_timestamp, row_no")})
"""
