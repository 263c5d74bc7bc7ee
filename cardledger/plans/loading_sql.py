"""DuckDB SQL equivalents of the ``loading`` queries."""

from cardledger.operators.records_sql import (
    CALENDAR_COLUMNS,
    EXPORT_RECORDS,
    FIELD_LIST,
    accepted,
    chunk_start_sql,
)

PUBLISHED_RECORDS = f"""
SELECT * REPLACE (strftime(date, '%Y-%m-%d %H:%M:%S') AS date)
FROM (SELECT {FIELD_LIST} FROM ({EXPORT_RECORDS}) WHERE fault IS NULL)
"""

CHUNKED_HISTORY = (
    f"SELECT *, {CALENDAR_COLUMNS}, {chunk_start_sql()} AS chunk_start FROM stored_txns"
)

BACKFILLED_ROWS = f"""
SELECT {FIELD_LIST}, {CALENDAR_COLUMNS}, {chunk_start_sql()} AS chunk_start
FROM ({accepted(EXPORT_RECORDS, "row_no", filled=True)})
"""
