"""DuckDB SQL equivalents of the ``reads`` plans with default parameters."""

from cardledger.operators.records_sql import total

CLIENT_ROWS = "SELECT * FROM stored_txns WHERE client_id = '7'"

MERCHANT_ROWS = "SELECT * FROM stored_txns WHERE merchant_id = '42'"

TIME_RANGE_ROWS = """
SELECT * FROM stored_txns WHERE date >= '2024-02-27 12:00:00' AND date < '2024-03-15 00:00:00'
"""

LATEST_ROWS = """
SELECT (row_number() OVER (ORDER BY date DESC, id DESC))::INT AS recency_rank, *
FROM stored_txns QUALIFY recency_rank <= 100
"""

LATEST_PER_CLIENT = """
SELECT client_id,
    (row_number() OVER (PARTITION BY client_id ORDER BY date DESC, id DESC))::INT AS recency_rank,
    id, date, merchant_id, amount
FROM stored_txns WHERE client_id IS NOT NULL QUALIFY recency_rank <= 5
"""

READ_REQUEST_RESULTS = f"""
WITH keyed AS (
    SELECT 'client' AS kind, client_id AS identifier, id, date, amount FROM stored_txns
    UNION ALL
    SELECT 'merchant', merchant_id, id, date, amount FROM stored_txns
)
SELECT request_id, count(id) AS txn_count, {total()} AS total_amount,
    first(id ORDER BY date DESC, id DESC) AS latest_id, max(date) AS latest_date
FROM read_requests LEFT JOIN keyed
    ON kind = key_kind AND identifier = key_value
    AND date >= coalesce(from_date, '-infinity') AND date < coalesce(to_date, 'infinity')
GROUP BY request_id
"""
