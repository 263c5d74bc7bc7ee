"""DuckDB SQL equivalents of the streaming ``steps``."""

from cardledger.operators.records_sql import (
    ARRIVAL_ORDER,
    BATCH_RECORDS,
    flag_duplicate_ids,
)

RECEIVED_MESSAGES = (
    f"SELECT {ARRIVAL_ORDER}, md5(value) AS payload_md5 FROM topic_messages"
)

ROWS_WRITTEN_PER_BATCH = f"""
SELECT batch_id, count(*) FILTER (reject_reason IS NULL) AS rows_written
FROM ({flag_duplicate_ids(BATCH_RECORDS, "batch_id, row_no")}) GROUP BY batch_id
"""

ROW_STATUSES = """
SELECT row_no, batch_id,
    CASE WHEN bool_or(id IS NULL OR date IS NULL) OVER (PARTITION BY batch_id)
        THEN 'failed' ELSE 'written' END AS status
FROM batch_rows
"""
