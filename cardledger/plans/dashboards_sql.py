"""DuckDB SQL equivalents of the ``dashboards`` queries, using their default parameters."""

from cardledger.operators.records_sql import (
    CALENDAR_COLUMNS,
    MONTH_START,
    normalise_location,
    total,
)

HOURLY_VOLUME = f"""
WITH hours AS (
    SELECT unnest(generate_series(date_trunc('hour', min(date)), max(date), INTERVAL 1 HOUR))
        AS hour_start
    FROM stored_txns
)
SELECT hour_start, count(id) AS txn_count, count(DISTINCT card_id) AS card_count,
    {total()} AS total_amount,
    (sum({total()}) OVER (ORDER BY hour_start ROWS 23 PRECEDING))::DECIMAL(20,2) AS trailing_amount
FROM hours LEFT JOIN stored_txns ON date_trunc('hour', date) = hour_start GROUP BY hour_start
"""

HEATMAP = f"""
SELECT coalesce(c.month, 0) AS month, day_of_week, hour_of_day, count(*) AS txn_count,
    {total()} AS total_amount, sum(amount)::DOUBLE / count(amount) AS mean_amount,
    count(*) FILTER (use_chip) AS chip_count
FROM (SELECT *, {CALENDAR_COLUMNS} FROM stored_txns) c GROUP BY day_of_week, hour_of_day, ROLLUP (c.month)
"""

STATE_TREND = f"""
WITH months AS (
    SELECT merchant_state, {MONTH_START} AS month_start, count(*) AS txn_count,
        {total()} AS total_amount,
        count(*) FILTER (use_chip) / nullif(count(use_chip), 0) AS chip_share
    FROM stored_txns GROUP BY ALL
)
SELECT m.*, p.total_amount AS previous_amount,
    CASE WHEN p.total_amount > 0
        THEN (m.total_amount - p.total_amount)::DOUBLE / p.total_amount::DOUBLE END AS growth
FROM months m LEFT JOIN months p
    ON p.merchant_state IS NOT DISTINCT FROM m.merchant_state
    AND p.month_start + INTERVAL 1 MONTH = m.month_start
"""

LOCATION_TOTALS = f"""
SELECT CASE grouping(state, city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'all' END AS level,
    state, city, count(*) AS txn_count, count(DISTINCT client_id) AS client_count,
    {total()} AS total_amount
FROM (
    SELECT *, {normalise_location("merchant_state")} AS state, {normalise_location("merchant_city")} AS city
    FROM stored_txns
)
GROUP BY ROLLUP (state, city)
"""

AMOUNT_BUCKETS = f"""
WITH buckets AS (
    SELECT CASE WHEN {normalise_location("merchant_city")} = 'ONLINE' THEN 'online'
            WHEN use_chip THEN 'chip' WHEN NOT use_chip THEN 'no_chip'
            ELSE 'unknown' END AS channel,
        floor(amount * 0.1)::BIGINT * 10 AS bucket_low, count(*) AS txn_count
    FROM stored_txns WHERE amount IS NOT NULL GROUP BY ALL
)
SELECT *, sum(txn_count) OVER (PARTITION BY channel ORDER BY bucket_low)
    / sum(txn_count) OVER (PARTITION BY channel) AS cumulative_share
FROM buckets
"""
