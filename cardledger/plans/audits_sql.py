"""DuckDB SQL equivalents of the ``audits`` queries."""

from cardledger.operators.records_sql import (
    EXPORT_RECORDS,
    MESSAGE_OBJECTS,
    MONTH_START,
    FIELD_LIST,
    accepted,
    normalise_label,
    na_to_null,
    to_flag,
    total,
)
from cardledger.plans.audits import CHIP_TRUE_VALUES, RECONCILED_FIELDS
from cardledger.schema import FIELDS

_MISMATCHED_FIELDS = ", ".join(
    f"CASE WHEN e.{name} IS DISTINCT FROM s.{name} THEN '{name}' END"
    for name in RECONCILED_FIELDS
)

RECONCILIATION = f"""
SELECT e.id,
    CASE WHEN s.id IS NULL THEN 'absent' WHEN concat_ws(',', {_MISMATCHED_FIELDS}) = '' THEN 'same'
        ELSE 'different' END AS status,
    CASE WHEN status = 'different' THEN concat_ws(',', {_MISMATCHED_FIELDS}) END AS differing,
    e.amount AS export_amount, s.amount AS stored_amount
FROM ({accepted(EXPORT_RECORDS, "row_no")}) e LEFT JOIN stored_txns s ON e.id = s.id
"""

ID_GAPS = """
SELECT lag(id) OVER w + 1 AS first_missing, id - 1 AS last_missing,
    id - lag(id) OVER w - 1 AS missing_count, lag(date) OVER w AS date_before, date AS date_after
FROM stored_txns WINDOW w AS (ORDER BY id) QUALIFY missing_count > 0
"""

DUPLICATE_IDS = f"""
WITH dates AS (
    SELECT id, count(DISTINCT date) > 1 AS date_conflict
    FROM (SELECT id, date FROM batch_rows UNION ALL SELECT id, date FROM stored_txns) GROUP BY id
), ids AS (
    SELECT id, count(*) AS copies, count(DISTINCT ({FIELD_LIST})) AS versions,
        min(batch_id) AS first_batch, max(batch_id) AS last_batch,
        id IN (SELECT id FROM stored_txns) AS already_stored
    FROM batch_rows GROUP BY id
)
SELECT * FROM ids JOIN dates USING (id) WHERE copies > 1 OR already_stored
"""

_CELLS = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, {na_to_null(name)} AS cell FROM export_rows"
    for name in FIELDS
)

COLUMN_PROFILE = f"""
WITH cells AS ({_CELLS}), commonest AS (
    SELECT column_name, cell AS top_value, count(*) AS top_count
    FROM cells WHERE cell IS NOT NULL GROUP BY column_name, cell
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, cell) = 1
)
SELECT column_name, count(cells.column_name) - count(cell) AS missing_count,
    count(cell) AS present_count, count(DISTINCT cell) AS distinct_count,
    max(length(cell))::INT AS max_length,
    min(top_value) AS top_value, coalesce(min(top_count), 0) AS top_count
FROM (SELECT unnest({list(FIELDS)}) AS column_name)
    LEFT JOIN cells USING (column_name) LEFT JOIN commonest USING (column_name)
GROUP BY column_name
"""

CHIP_LABELS = f"""
SELECT spelling, count(*) AS row_count, {to_flag("spelling")} AS default_flag,
    spelling IN {CHIP_TRUE_VALUES} AS mapped_flag
FROM (SELECT {normalise_label(na_to_null("use_chip"))} AS spelling FROM export_rows) GROUP BY spelling
"""

SCHEMA_DRIFT = f"""
WITH fields AS (
    SELECT appended_at, field.key AS field_name,
        CASE WHEN field.type = 'VARCHAR' THEN 'string'
            WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(field.type) END AS json_type
    FROM ({MESSAGE_OBJECTS}) message, json_each(message.j) field
    QUALIFY row_number() OVER (
        PARTITION BY partition_no, offset_no, field.key ORDER BY field.id DESC) = 1
)
SELECT field_name, json_type, field_name IN {FIELDS} AS expected, count(*) AS message_count,
    min(appended_at) AS first_seen, max(appended_at) AS last_seen
FROM fields GROUP BY field_name, json_type
"""

PARTITION_OFFSETS = """
SELECT partition_no, min(offset_no) AS first_offset, max(offset_no) + 1 AS next_offset,
    count(*) AS message_count, next_offset - first_offset - message_count AS missing_offsets,
    count(*) FILTER (step > 1) AS gap_count,
    coalesce(sum(octet_length(value)), 0)::BIGINT AS total_bytes,
    max(appended_at) AS last_appended_at
FROM (
    SELECT *, offset_no - lag(offset_no) OVER (PARTITION BY partition_no ORDER BY offset_no) AS step
    FROM topic_messages
)
GROUP BY partition_no
"""

DAILY_INGESTION_LAG = """
WITH lags AS (
    SELECT processing_timestamp, processing_timestamp::DATE AS day,
        date_diff('second', date_trunc('second', date), date_trunc('second', processing_timestamp))
            AS delay
    FROM stored_txns
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY day ORDER BY delay) AS place,
        count(*) OVER (PARTITION BY day) AS n,
        count(*) OVER (PARTITION BY processing_timestamp) AS batch_size
    FROM lags
)
SELECT day, count(*) AS txn_count, count(DISTINCT processing_timestamp) AS batch_count,
    max(batch_size) AS largest_batch,
    min(delay) FILTER (place = ceil(0.50 * n)) AS lag_p50,
    min(delay) FILTER (place = ceil(0.95 * n)) AS lag_p95,
    min(delay) FILTER (place = ceil(0.99 * n)) AS lag_p99,
    max(delay) AS lag_max, count(*) FILTER (delay < 0) AS early_count
FROM ranked GROUP BY day
"""

RESTATED_MONTHS = f"""
SELECT merchant_id, {MONTH_START} AS month_start, count(*) FILTER (NOT late) AS closed_count,
    {total("CASE WHEN NOT late THEN amount END")} AS closed_amount, count(*) AS final_count,
    {total()} AS final_amount, max(processing_timestamp) AS settled_at
FROM (SELECT *, processing_timestamp >= {MONTH_START} + INTERVAL 1 MONTH AS late FROM stored_txns)
GROUP BY merchant_id, month_start HAVING bool_or(late)
"""
