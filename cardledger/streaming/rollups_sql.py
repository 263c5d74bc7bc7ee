"""DuckDB SQL equivalents of the ``rollups`` results."""

from cardledger.operators.records_sql import (
    ARRIVAL_ORDER,
    BATCH_RECORDS,
    MESSAGE_RECORDS,
    accepted,
    total,
)

MERCHANT_DAYS = f"""
SELECT merchant_id, date::DATE AS day, count(*) AS txn_count, {total()} AS total_amount,
    min(amount) AS min_amount, max(amount) AS max_amount
FROM (
    SELECT merchant_id, date, amount FROM stored_txns
    UNION ALL
    SELECT merchant_id, date, amount
    FROM ({accepted(BATCH_RECORDS, "batch_id, row_no", filled=True)})
)
GROUP BY merchant_id, day
"""

STATE_HOURS = f"""
SELECT date_trunc('hour', date) AS hour_start, merchant_state, count(*) AS txn_count,
    {total()} AS total_amount
FROM ({accepted(MESSAGE_RECORDS, ARRIVAL_ORDER)}) GROUP BY hour_start, merchant_state
"""
