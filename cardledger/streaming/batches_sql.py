"""DuckDB reference queries for ``batches``."""

from cardledger.operators.records_sql import (
    BATCH_RECORDS,
    CALENDAR_COLUMNS,
    FIELD_LIST,
    accepted,
    flag_duplicate_ids,
    total,
)

WRITE_COUNTS = f"""
SELECT batch_id, count(*) AS rows_in,
    count(*) FILTER (reject_reason <> 'duplicate_id') AS rows_invalid,
    count(*) FILTER (reject_reason = 'duplicate_id') AS rows_duplicate,
    count(*) FILTER (reject_reason IS NULL) AS rows_written,
    {total("CASE WHEN reject_reason IS NULL THEN amount END")} AS amount_written
FROM ({flag_duplicate_ids(BATCH_RECORDS, "batch_id, row_no", filled=True)}) GROUP BY batch_id
"""

TABLE_FROM_BATCHES = f"""
SELECT {FIELD_LIST}, {CALENDAR_COLUMNS} FROM ({accepted(BATCH_RECORDS, "batch_id, row_no")})
"""
