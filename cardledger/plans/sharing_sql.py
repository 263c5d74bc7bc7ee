"""DuckDB SQL equivalents of the ``sharing`` plans."""

from cardledger.operators.records_sql import (
    BATCH_RECORDS,
    CALENDAR_COLUMNS,
    FIELD_LIST,
    accepted,
    chunk_start_sql,
    total,
)

VOLUME_BY_STAGE = f"""
SELECT stage, date::DATE AS day, count(*) AS txn_count, count(DISTINCT client_id) AS client_count,
    {total()} AS total_amount
FROM (
    SELECT unnest(['initial', 'loaded', 'compacted']) AS stage, {FIELD_LIST} FROM stored_txns
    UNION ALL
    SELECT unnest(['loaded', 'compacted']), {FIELD_LIST}
    FROM ({accepted(BATCH_RECORDS, "batch_id, row_no", filled=True)})
)
WHERE date >= '2024-12-20 12:00:00' AND date < '2025-01-10'
GROUP BY stage, day
"""

OFFLOADED_ROWS = f"""
SELECT {FIELD_LIST}, processing_timestamp, {CALENDAR_COLUMNS}, {chunk_start_sql()} AS chunk_start,
    CASE WHEN processing_timestamp < '2024-10-01' THEN 1 ELSE 2 END AS run_no
FROM stored_txns
"""
