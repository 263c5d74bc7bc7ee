"""DuckDB reference query for the outage simulation in ``database``."""

from cardledger.operators.records_sql import BATCH_RECORDS, flag_duplicate_ids

# The second and third batches are redelivered after all the others.
_RECORDS_WITH_RESENT_FLAG = f"""
SELECT *, dense_rank() OVER (ORDER BY batch_id) IN (2, 3) AS is_resent FROM ({BATCH_RECORDS})
"""

DELIVERIES = f"""
WITH written AS (
    SELECT batch_id, is_resent, 'written' AS status, count(*) AS rows_in,
        count(*) FILTER (reject_reason IS NULL) AS rows_written,
        sum(amount) FILTER (reject_reason IS NULL) AS amount
    FROM ({flag_duplicate_ids(_RECORDS_WITH_RESENT_FLAG, "is_resent, batch_id, row_no")})
    GROUP BY batch_id, is_resent
)
SELECT batch_id, if(is_resent, 'resent', 'live') AS delivery, status, rows_in, rows_written,
    (sum(rows_written) OVER so_far)::BIGINT AS table_rows,
    coalesce(sum(amount) OVER so_far, 0)::DECIMAL(20,2) AS table_amount
FROM (
    FROM written
    UNION ALL
    SELECT batch_id, false, 'failed', rows_in, 0, NULL FROM written WHERE is_resent
)
WINDOW so_far AS (ORDER BY is_resent, batch_id)
"""
