"""DuckDB SQL equivalent of the ``landing`` result."""

from cardledger.operators.records_sql import (
    FILE_CELLS,
    flag_duplicate_ids,
    total,
    parse_cells,
)

_RECORDS = f"""
SELECT r.* REPLACE (CASE WHEN extra_cells THEN 'extra_cells' ELSE r.fault END AS fault), landed_at
FROM ({parse_cells(FILE_CELLS)}) r JOIN export_files USING (file_id)
"""

FILE_RECONCILIATION = f"""
SELECT file_id, count(record_no) AS record_count, count(fault) AS unreadable_count,
    count(*) FILTER (fault IS NULL AND violations <> '') AS unstorable_count,
    count(*) FILTER (reject_reason = 'duplicate_id') AS duplicate_count,
    count(record_no) FILTER (reject_reason IS NULL) AS stored_count,
    {total("CASE WHEN reject_reason IS NULL THEN amount END")} AS stored_amount
FROM export_files LEFT JOIN ({flag_duplicate_ids(_RECORDS, "landed_at, file_id, record_no")}) USING (file_id)
GROUP BY file_id
"""
