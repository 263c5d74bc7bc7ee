"""DuckDB SQL equivalents of the ``recovery`` plans."""

from cardledger.operators.records_sql import (
    BATCH_RECORDS,
    EXPORT_RECORDS,
    MESSAGE_RECORDS,
    FIELD_LIST,
    accepted,
    chunk_start_sql,
    validate_records,
    total,
    nullify_nan,
)
from cardledger.plans.audits_sql import ID_GAPS
from cardledger.schema import MAX_TEXT_LENGTHS

_TEXT_TOO_LONG_PREDICATE = " OR ".join(
    f"length({name}) > {limit}" for name, limit in MAX_TEXT_LENGTHS.items()
)

CHUNK_INTEGRITY = f"""
SELECT {chunk_start_sql()} AS chunk_start, count(*) AS txn_count, 0::BIGINT AS repeated_id,
    0::BIGINT AS unindexed_id, 0::BIGINT AS wrong_chunk, 0::BIGINT AS wrong_calendar,
    count(*) FILTER ({_TEXT_TOO_LONG_PREDICATE}) AS overlong_text
FROM (
    SELECT {FIELD_LIST} FROM stored_txns
    UNION ALL
    SELECT {FIELD_LIST} FROM ({accepted(BATCH_RECORDS, "batch_id, row_no", filled=True)})
)
GROUP BY chunk_start
"""

DAILY_REJECTIONS = f"""
SELECT appended_at::DATE AS day, reject_reason, count(*) AS message_count,
    min(appended_at) AS first_seen, count(*) / sum(count(*)) OVER (PARTITION BY day) AS day_share
FROM ({validate_records(MESSAGE_RECORDS)}) GROUP BY day, reject_reason
QUALIFY day_share > 0 AND reject_reason IS NOT NULL
"""

GAP_RECOVERY_PLAN = f"""
SELECT first_missing, last_missing, missing_count, count(id) AS offered_count,
    {total()} AS offered_amount
FROM ({ID_GAPS}) LEFT JOIN ({accepted(EXPORT_RECORDS, "row_no")})
    ON id BETWEEN first_missing AND last_missing
GROUP BY first_missing, last_missing, missing_count
"""

_WIRE_FORMAT_RECORDS = """
SELECT * REPLACE (date_trunc('second', date) AS date, amount::DOUBLE AS amount),
    NULL::VARCHAR AS fault
FROM stored_txns
"""

REPUBLISHED_RECORDS = f"""
SELECT {FIELD_LIST} FROM ({validate_records(nullify_nan(_WIRE_FORMAT_RECORDS))}) WHERE reject_reason IS NULL
"""
