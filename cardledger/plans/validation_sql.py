"""DuckDB SQL equivalents of the ``validation`` plans."""

from cardledger.operators.records_sql import (
    BATCH_RECORDS,
    EXPORT_RECORDS,
    FILE_CELLS,
    MESSAGE_RECORDS,
    FIELD_LIST,
    flag_duplicate_ids,
    validate_records,
)

FILE_RECORDS = (
    f"SELECT file_id, record_no, {FIELD_LIST}, extra_cells FROM ({FILE_CELLS})"
)

REJECTED_EXPORT_ROWS = f"""
SELECT row_no, reject_reason, raw.id AS raw_id, raw.date AS raw_date, raw.amount AS raw_amount
FROM ({flag_duplicate_ids(EXPORT_RECORDS, "row_no")}) JOIN export_rows raw USING (row_no)
WHERE reject_reason IS NOT NULL
"""

DECODED_MESSAGES = f"""
SELECT partition_no, offset_no, {FIELD_LIST}, fault IS NOT NULL AS corrupt FROM ({MESSAGE_RECORDS})
"""

VIOLATIONS = (
    f"SELECT row_no, violations, {FIELD_LIST} FROM ({validate_records(BATCH_RECORDS)})"
)
