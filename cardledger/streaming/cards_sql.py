"""DuckDB reference queries for ``cards``, using the jobs' default parameters."""

from cardledger.operators.records_sql import (
    BATCH_RECORDS,
    validate_records,
    total,
    seconds_between_sql,
)

CARD_STATUS = """
SELECT card_id, count(*) OVER card AS txn_count,
    coalesce(sum(amount) OVER card, 0)::DECIMAL(20,2) AS total_amount,
    min(date) OVER card AS first_date, id AS last_id, date AS last_date,
    merchant_id AS last_merchant_id, amount AS last_amount
FROM stored_txns WHERE card_id IS NOT NULL WINDOW card AS (PARTITION BY card_id)
QUALIFY row_number() OVER (card ORDER BY date DESC, id DESC) = 1
"""

BURST_ALERTS = f"""
SELECT card_id, window_start, count(*) AS txn_count, {total()} AS total_amount
FROM (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, date) - to_minutes(unnest([0, 5])) AS window_start
    FROM stored_txns WHERE card_id IS NOT NULL
)
GROUP BY card_id, window_start HAVING txn_count >= 4
"""

HISTORY_ALERTS = f"""
WITH history AS (
    SELECT card_id, max(amount) AS greatest_amount, list(DISTINCT merchant_state) AS states
    FROM stored_txns GROUP BY card_id
)
SELECT row_no, id, card_id, states IS NULL AS unknown_card,
    coalesce(NOT list_contains(states, merchant_state), false) AS new_state,
    coalesce(amount > 0 AND amount > greatest_amount, false) AS record_amount
FROM ({validate_records(BATCH_RECORDS)}) LEFT JOIN history USING (card_id)
WHERE reject_reason IS NULL AND card_id IS NOT NULL AND (unknown_card OR new_state OR record_amount)
"""

REFUND_PAIRS = f"""
SELECT p.id AS purchase_id, r.id AS refund_id, card_id, merchant_id, p.amount,
    {seconds_between_sql("p.date", "r.date")} AS gap_seconds
FROM stored_txns p JOIN stored_txns r USING (card_id, merchant_id)
WHERE p.amount > 0 AND r.amount = -p.amount AND r.date BETWEEN p.date AND p.date + INTERVAL 7 DAY
"""
