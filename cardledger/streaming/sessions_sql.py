"""DuckDB SQL equivalent of the ``sessions`` result, using the default session gap."""

from cardledger.operators.records_sql import total

CLIENT_SESSIONS = f"""
WITH marked AS (
    SELECT *, date > lag(date) OVER (PARTITION BY client_id ORDER BY date, id) + INTERVAL 30 MINUTE
        AS after_pause
    FROM stored_txns WHERE client_id IS NOT NULL
), numbered AS (
    SELECT *,
        count(*) FILTER (after_pause) OVER (PARTITION BY client_id ORDER BY date, id) AS pauses
    FROM marked
)
SELECT client_id, min(date) AS first_date, max(date) AS last_date, count(*) AS txn_count,
    {total()} AS total_amount
FROM numbered GROUP BY client_id, pauses
"""
