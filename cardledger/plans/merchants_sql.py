"""DuckDB SQL equivalents of the ``merchants`` plans with default parameters."""

from cardledger.operators.records_sql import MONTH_START, total

MONTHLY_TOP_MERCHANTS = f"""
WITH totals AS (
    SELECT {MONTH_START} AS month_start, merchant_id, count(*) AS txn_count,
        {total()} AS total_amount
    FROM stored_txns WHERE merchant_id IS NOT NULL GROUP BY ALL
)
SELECT month_start,
    (row_number() OVER (m ORDER BY total_amount DESC, merchant_id))::INT AS merchant_rank,
    merchant_id, txn_count, total_amount,
    CASE WHEN sum(total_amount) OVER m > 0
        THEN total_amount::DOUBLE / (sum(total_amount) OVER m)::DOUBLE END AS month_share
FROM totals WINDOW m AS (PARTITION BY month_start) QUALIFY merchant_rank <= 10
"""

ROLLING_METRICS = f"""
SELECT merchant_id, day, {total("CASE WHEN date::DATE = day THEN amount END")} AS day_amount,
    {total()} AS week_amount, count(*) AS week_txns, count(DISTINCT client_id) AS week_clients
FROM (SELECT *, date::DATE + unnest(range(7))::INT AS day FROM stored_txns)
WHERE merchant_id IS NOT NULL GROUP BY merchant_id, day HAVING bool_or(date::DATE = day)
"""

MERCHANT_PROFILES = f"""
WITH cities AS (
    SELECT merchant_id, merchant_city AS usual_city
    FROM stored_txns WHERE merchant_city IS NOT NULL GROUP BY merchant_id, merchant_city
    QUALIFY row_number() OVER (PARTITION BY merchant_id ORDER BY count(*) DESC, merchant_city) = 1
)
SELECT merchant_id, count(*) AS txn_count, count(DISTINCT client_id) AS client_count,
    min(date) AS first_date, max(date) AS last_date,
    {total("greatest(amount, 0)")} AS purchase_amount,
    {total("greatest(-amount, 0)")} AS refund_amount,
    (list(amount ORDER BY amount) FILTER (amount > 0))[(count(*) FILTER (amount > 0) + 1) // 2]
        AS median_purchase,
    min(usual_city) AS usual_city
FROM stored_txns LEFT JOIN cities USING (merchant_id)
WHERE merchant_id IS NOT NULL GROUP BY merchant_id
"""
