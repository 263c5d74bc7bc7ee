"""DuckDB SQL equivalents of the ``ingest`` results, excluding the processing timestamp."""

from cardledger.operators.records_sql import (
    ARRIVAL_ORDER,
    CALENDAR_COLUMNS,
    EXPORT_RECORDS,
    MESSAGE_RECORDS,
    FIELD_LIST,
    accepted,
    chunk_start_sql,
    flag_duplicate_ids,
    total,
)

TABLE_FROM_TOPIC = f"SELECT {FIELD_LIST}, {CALENDAR_COLUMNS} FROM ({accepted(MESSAGE_RECORDS, ARRIVAL_ORDER)})"

TABLE_FROM_EXPORT = f"SELECT {FIELD_LIST}, {CALENDAR_COLUMNS} FROM ({accepted(EXPORT_RECORDS, 'row_no')})"

MESSAGE_OUTCOMES = f"""
SELECT partition_no, offset_no,
    CASE WHEN reject_reason IS NULL THEN 'stored' ELSE 'quarantined' END AS outcome,
    CASE WHEN reject_reason IS NULL THEN id END AS id,
    CASE WHEN reject_reason IS NULL THEN amount END AS amount
FROM ({flag_duplicate_ids(MESSAGE_RECORDS, ARRIVAL_ORDER)})
"""

CHUNKS_AFTER_REPLAY = f"""
SELECT {chunk_start_sql()} AS chunk_start, count(*) AS txn_count, count(*) FILTER (added) AS added_count,
    {total()} AS total_amount
FROM (
    SELECT date, amount, false AS added FROM stored_txns
    UNION ALL
    SELECT date, amount, true FROM ({accepted(MESSAGE_RECORDS, ARRIVAL_ORDER, filled=True)})
)
GROUP BY chunk_start
"""

DEAD_LETTERS = f"""
SELECT partition_no, offset_no, reject_reason, octet_length(value) AS payload_bytes
FROM ({flag_duplicate_ids(MESSAGE_RECORDS, ARRIVAL_ORDER, filled=True)}) WHERE reject_reason IS NOT NULL
"""
