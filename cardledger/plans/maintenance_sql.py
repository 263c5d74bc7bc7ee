"""DuckDB SQL equivalents of the ``maintenance`` plans with default parameters."""

from cardledger.operators.records_sql import (
    BATCH_RECORDS,
    FIELD_LIST,
    accepted,
    chunk_start_sql,
    validate_records,
    total,
)
from cardledger.schema import FIELDS

_ROW_CHANGED_PREDICATE = " OR ".join(
    f"c.{name} IS DISTINCT FROM s.{name}" for name in FIELDS
)

CORRECTED_TABLE = f"""
WITH corrections AS (
    SELECT {FIELD_LIST} FROM ({accepted(BATCH_RECORDS, "batch_id DESC, row_no DESC")})
)
SELECT c.*,
    CASE WHEN s.id IS NULL THEN 'inserted' WHEN {_ROW_CHANGED_PREDICATE} THEN 'updated'
        ELSE 'unchanged' END AS outcome
FROM corrections c LEFT JOIN stored_txns s ON c.id = s.id
UNION ALL
SELECT {FIELD_LIST}, 'unchanged' FROM stored_txns ANTI JOIN corrections USING (id)
"""

RECOVERED_ROWS = f"""
SELECT r.id, row_no, r.date, r.client_id, r.merchant_id, r.amount,
    raw.merchant_state AS refused_state
FROM ({validate_records(BATCH_RECORDS)}) r JOIN batch_rows raw USING (row_no)
WHERE violations = 'too_long_merchant_state'
    AND r.id NOT IN (SELECT id FROM stored_txns)
    AND r.id NOT IN (SELECT id FROM ({accepted(BATCH_RECORDS, "batch_id, row_no")}))
QUALIFY row_number() OVER (PARTITION BY r.id ORDER BY r.batch_id, row_no) = 1
"""

REPAIRED_ZIPS = r"""
SELECT id, date, zip AS old_zip, lpad(split_part(zip, '.', 1), 5, '0') AS new_zip
FROM stored_txns WHERE regexp_full_match(zip, '[0-9]{3,5}(\.0)?') AND new_zip <> zip
"""

CHUNK_STATS = f"""
SELECT {chunk_start_sql()} AS chunk_start, count(*) AS txn_count, min(id) AS min_id, max(id) AS max_id,
    {total()} AS total_amount
FROM stored_txns GROUP BY chunk_start
"""

CHUNK_TIERS = f"""
SELECT {chunk_start_sql()} AS chunk_start,
    CASE WHEN {chunk_start_sql()} + 7 <= DATE '2024-04-01' THEN 'archived' ELSE 'live' END AS tier,
    count(*) AS txn_count, min(date) AS first_date, max(date) AS last_date,
    {total()} AS total_amount
FROM stored_txns GROUP BY chunk_start, tier
"""
