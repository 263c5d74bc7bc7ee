"""DuckDB SQL equivalents of the ``risk`` plans, using their default parameters."""

from cardledger.operators.records_sql import (
    normalise_location,
    total,
    seconds_between_sql,
)

DOUBLE_CHARGES = f"""
SELECT id, lag(id) OVER w AS previous_id, card_id, merchant_id, amount,
    {seconds_between_sql("lag(date) OVER w", "date")} AS gap_seconds
FROM stored_txns WHERE amount > 0 AND card_id IS NOT NULL AND merchant_id IS NOT NULL
WINDOW w AS (PARTITION BY card_id, merchant_id, amount ORDER BY date, id)
QUALIFY date <= lag(date) OVER w + INTERVAL 120 SECOND
"""

STATE_HOPS = f"""
SELECT id, lag(id) OVER w AS previous_id, card_id, lag(state) OVER w AS from_state,
    state AS to_state, {seconds_between_sql("lag(date) OVER w", "date")} AS gap_seconds
FROM (SELECT *, {normalise_location("merchant_state")} AS state FROM stored_txns)
WHERE card_id IS NOT NULL AND state IS NOT NULL
WINDOW w AS (PARTITION BY card_id ORDER BY date, id)
QUALIFY from_state <> to_state AND date <= lag(date) OVER w + INTERVAL 1 HOUR
"""

CARD_VELOCITY = f"""
WITH uses AS (
    SELECT *, row_number() OVER w AS place, lag(date) OVER w AS last_use
    FROM stored_txns WHERE card_id IS NOT NULL WINDOW w AS (PARTITION BY card_id ORDER BY date, id)
)
SELECT t.id, t.card_id, count(*) FILTER (e.date >= t.date - INTERVAL 1 HOUR) AS count_1h,
    count(e.id) AS count_24h, {total("e.amount")} AS amount_24h,
    {seconds_between_sql("t.last_use", "t.date")} AS seconds_since_last
FROM uses t LEFT JOIN uses e
    ON e.card_id = t.card_id AND e.place < t.place AND e.date >= t.date - INTERVAL 24 HOUR
GROUP BY t.id, t.card_id, t.date, t.last_use
"""

AMOUNT_OUTLIERS = """
SELECT id, client_id, amount, count(*) OVER w AS prior_count, avg(amount) OVER w AS prior_mean,
    (amount - avg(amount) OVER w) / stddev_samp(amount) OVER w AS z_score
FROM stored_txns WHERE amount > 0 AND client_id IS NOT NULL
WINDOW w AS (
    PARTITION BY client_id ORDER BY date, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY prior_count >= 20 AND min(amount) OVER w < max(amount) OVER w AND z_score > 4
"""

REFUND_MATCHES = """
SELECT r.id AS refund_id, -r.amount AS refund_amount, p.id AS purchase_id, p.date AS purchase_date,
    p.amount AS purchase_amount
FROM stored_txns r LEFT JOIN stored_txns p
    ON p.card_id = r.card_id AND p.merchant_id = r.merchant_id AND p.amount >= -r.amount
    AND p.date BETWEEN r.date - INTERVAL 30 DAY AND r.date
WHERE r.amount < 0
QUALIFY row_number() OVER (PARTITION BY r.id ORDER BY p.date DESC, p.id DESC) = 1
"""
