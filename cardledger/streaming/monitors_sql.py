"""DuckDB SQL equivalents of the exact (non-approximate) ``monitors`` results."""

from cardledger.operators.records_sql import (
    MESSAGE_RECORDS,
    chunk_start_sql,
    validate_records,
)

FEED_HEALTH = f"""
SELECT date_trunc('hour', appended_at) AS hour_start, count(*) AS message_count,
    count(*) FILTER (coalesce(octet_length(value), 0) = 0) AS empty_count,
    count(fault) AS corrupt_count,
    count(*) FILTER (octet_length(value) > 0 AND fault IS NULL AND violations <> '')
        AS unstorable_count,
    count(*) FILTER (reject_reason IS NULL) AS good_count,
    count(reject_reason) / count(*) AS fault_share
FROM ({validate_records(MESSAGE_RECORDS)}) GROUP BY hour_start
"""

BATCH_LATENESS = f"""
WITH marks AS (
    SELECT batch_id, max(max(date)) OVER (
        ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_mark
    FROM batch_rows GROUP BY batch_id
)
SELECT batch_id, count(date) AS dated_rows, high_mark,
    count(*) FILTER (date < high_mark - INTERVAL 1 HOUR) AS late_1h,
    count(*) FILTER (date < high_mark - INTERVAL 1 DAY) AS late_1d,
    count(*) FILTER (date < high_mark - INTERVAL 7 DAY) AS late_7d,
    count(DISTINCT {chunk_start_sql()}) FILTER ({chunk_start_sql()} < {chunk_start_sql("high_mark")}) AS old_chunks
FROM batch_rows JOIN marks USING (batch_id) GROUP BY batch_id, high_mark
"""
