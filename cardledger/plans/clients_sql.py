"""DuckDB SQL equivalents of the ``clients`` queries, using their default parameters."""

from cardledger.operators.records_sql import MONTH_START, total

STATEMENTS = f"""
WITH dated AS (
    SELECT *, {MONTH_START} AS month_start FROM stored_txns WHERE client_id IS NOT NULL
), calendar AS (
    SELECT client_id,
        unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
            AS month_start
    FROM dated GROUP BY client_id
), months AS (
    SELECT client_id, month_start, count(id) AS txn_count,
        {total("greatest(amount, 0)")} AS purchase_amount,
        {total("greatest(-amount, 0)")} AS refund_amount,
        sum({total()}) OVER (PARTITION BY client_id ORDER BY month_start) AS closing
    FROM calendar LEFT JOIN dated USING (client_id, month_start) GROUP BY client_id, month_start
)
SELECT client_id, month_start, txn_count,
    (closing - purchase_amount + refund_amount)::DECIMAL(20,2) AS opening_total,
    purchase_amount, refund_amount, closing::DECIMAL(20,2) AS closing_total
FROM months
"""

COHORTS = f"""
WITH members AS (
    SELECT client_id, min({MONTH_START}) AS cohort_month,
        count(*) OVER (PARTITION BY min({MONTH_START})) AS cohort_size
    FROM stored_txns WHERE client_id IS NOT NULL GROUP BY client_id
)
SELECT cohort_month, date_diff('month', cohort_month, date)::INT AS months_since,
    count(DISTINCT client_id) AS active_clients, cohort_size,
    active_clients / cohort_size AS retention
FROM stored_txns JOIN members USING (client_id) GROUP BY cohort_month, months_since, cohort_size
"""

SUBSCRIPTIONS = f"""
SELECT client_id, merchant_id, amount, min({MONTH_START}) AS first_month,
    max({MONTH_START}) AS last_month, count(DISTINCT {MONTH_START})::INT AS month_count,
    count(*) AS txn_count
FROM (
    SELECT *, year(date) * 12 + month(date) - dense_rank() OVER (
        PARTITION BY client_id, merchant_id, amount ORDER BY {MONTH_START}) AS run
    FROM stored_txns WHERE amount > 0 AND client_id IS NOT NULL AND merchant_id IS NOT NULL
)
GROUP BY client_id, merchant_id, amount, run HAVING month_count >= 3
"""
