"""DuckDB SQL fragments for record parsing and validation, used to build each job's queries."""

from cardledger.functions.cells import NA_TOKENS
from cardledger.schema import CHUNK_INTERVAL_DAYS, FIELDS, MAX_TEXT_LENGTHS

FIELD_LIST = ", ".join(FIELDS)
ARRIVAL_ORDER = "appended_at, partition_no, offset_no"
CALENDAR_COLUMNS = (
    "hour(date)::INT AS hour_of_day, (dayofweek(date) + 1)::INT AS day_of_week,"
    " month(date)::INT AS month"
)
MONTH_START = "date_trunc('month', date)::DATE"

_ASCII_LOWERCASE = "abcdefghijklmnopqrstuvwxyz"
_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def total(amount: str = "amount") -> str:
    return f"coalesce(sum({amount}), 0)::DECIMAL(20,2)"


def chunk_start_sql(time_col: str = "date") -> str:
    return f"time_bucket(INTERVAL {CHUNK_INTERVAL_DAYS} DAY, {time_col}, TIMESTAMP '1970-01-01')::DATE"


def seconds_between_sql(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) // 1000000)"


def normalise_location(text: str) -> str:
    return f"nullif(translate(trim({text}, ' '), '{_ASCII_LOWERCASE}', '{_ASCII_LOWERCASE.upper()}'), '')"


def normalise_label(text: str) -> str:
    return f"translate(trim({text}, ' '), '{_ASCII_LOWERCASE.upper()}', '{_ASCII_LOWERCASE}')"


def na_to_null(cell: str) -> str:
    return f"CASE WHEN {cell} NOT IN {NA_TOKENS} THEN {cell} END"


def to_int(cell: str) -> str:
    text = f"trim({cell}, ' ')"
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN TRY_CAST({text} AS BIGINT) END"


def to_number(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '{_NUMBER_PATTERN}') THEN TRY_CAST({text} AS DOUBLE) END"


def to_amount(cell: str) -> str:
    return to_number(f"replace(trim({cell}, ' '), '$', '')")


def to_flag(cell: str) -> str:
    text = normalise_label(cell)
    return f"NOT coalesce({text} = 'false' OR {to_number(text)} = 0, false)"


def to_date(cell: str) -> str:
    text = f"trim({cell}, ' ')"
    return rf"""CASE
        WHEN regexp_full_match(
            {text}, '\d{{4}}-\d\d-\d\d([ T]\d\d:\d\d(:\d\d(\.\d+)?)?)?(Z|[+-]\d\d:\d\d)?')
        THEN try_strptime(
            replace(regexp_replace({text}, '(\.\d+)?(Z|[+-]\d\d:\d\d)?$', ''), 'T', ' '),
            ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d'])
        WHEN regexp_full_match({text}, '\d\d?/\d\d?/\d{{4}}( \d\d?:\d\d(:\d\d)?)?')
        THEN try_strptime({text}, ['%m/%d/%Y %H:%M:%S', '%m/%d/%Y %H:%M', '%m/%d/%Y'])
    END"""


def parse_cells(cells_sql: str) -> str:
    """Build a query that parses string cells into typed fields, setting ``fault`` on parse errors."""
    return f"""
    SELECT * REPLACE (
            {to_int("c.id")} AS id, {to_date("c.date")} AS date, {to_amount("c.amount")} AS amount,
            {to_flag("c.use_chip")} AS use_chip,
            {", ".join(f"{na_to_null(f'c.{name}')} AS {name}" for name in MAX_TEXT_LENGTHS)}),
        CASE
            WHEN {na_to_null("c.id")} IS NOT NULL AND {to_int("c.id")} IS NULL THEN 'bad_id'
            WHEN {na_to_null("c.date")} IS NOT NULL AND {to_date("c.date")} IS NULL THEN 'bad_date'
            WHEN {na_to_null("c.amount")} IS NOT NULL AND {to_amount("c.amount")} IS NULL
            THEN 'bad_amount'
        END AS fault
    FROM ({cells_sql}) c
    """


def nullify_nan(records_sql: str) -> str:
    text_cols = ", ".join(
        f"nullif({name}, 'nan') AS {name}" for name in MAX_TEXT_LENGTHS
    )
    amount = "CASE WHEN NOT isnan(amount) THEN amount END AS amount"
    return f"SELECT * REPLACE ({text_cols}, {amount}) FROM ({records_sql})"


def validate_records(records_sql: str) -> str:
    """Build a query that validates records and converts them to the storage schema.

    Adds ``violations`` with every failed constraint and ``reject_reason`` with the first error.
    """
    length_checks = {
        name: f"length(rtrim(r.{name}, ' ')) <= {limit}"
        for name, limit in MAX_TEXT_LENGTHS.items()
    }
    text_cols = (
        f"CASE WHEN {length_checks[n]} THEN left(r.{n}, {MAX_TEXT_LENGTHS[n]}) END AS {n}"
        for n in length_checks
    )
    length_violations = (
        f"CASE WHEN NOT {length_checks[name]} THEN 'too_long_{name}' END"
        for name in length_checks
    )
    rounded = "TRY_CAST(r.amount::VARCHAR AS DECIMAL(18,2))"
    amount = f"CASE WHEN abs({rounded}) < 100000000 THEN {rounded}::DECIMAL(10,2) END"
    return f"""
    SELECT *, coalesce(fault, nullif(split_part(violations, ',', 1), '')) AS reject_reason
    FROM (
        SELECT * REPLACE ({", ".join(text_cols)}, {amount} AS amount),
            concat_ws(',',
                CASE WHEN r.id IS NULL THEN 'null_id' END,
                CASE WHEN r.date IS NULL THEN 'null_date' END,
                {", ".join(length_violations)},
                CASE WHEN r.amount IS NOT NULL AND {amount} IS NULL THEN 'amount_overflow' END
            ) AS violations
        FROM ({records_sql}) r
    )
    """


def flag_duplicate_ids(records_sql: str, order_by: str, filled: bool = False) -> str:
    """Build a query that validates records and rejects duplicate ids.

    If ``filled`` is true, ids already in ``stored_txns`` also count as duplicates.
    """
    existing_id_clause = "OR id IN (SELECT id FROM stored_txns)" if filled else ""
    return f"""
    SELECT * REPLACE (coalesce(s.reject_reason, CASE
        WHEN row_number() OVER (PARTITION BY id, s.reject_reason ORDER BY {order_by}) > 1 {existing_id_clause}
        THEN 'duplicate_id' END) AS reject_reason)
    FROM ({validate_records(records_sql)}) s
    """


def accepted(records_sql: str, order_by: str, filled: bool = False) -> str:
    return f"SELECT * FROM ({flag_duplicate_ids(records_sql, order_by, filled)}) WHERE reject_reason IS NULL"


EXPORT_RECORDS = parse_cells("SELECT * FROM export_rows")

BATCH_RECORDS = nullify_nan("SELECT *, NULL::VARCHAR AS fault FROM batch_rows")

MESSAGE_OBJECTS = """
SELECT *,
    CASE WHEN json_valid(text) THEN CASE WHEN json_type(text) = 'OBJECT' THEN text END END AS j
FROM (SELECT *, TRY(decode(value)) AS text FROM topic_messages)
"""

_MESSAGE_FIELDS = rf"""
SELECT *,
    CASE WHEN json_type(j, '$.id') IN ('BIGINT', 'UBIGINT')
        THEN TRY_CAST(j ->> '$.id' AS BIGINT) END AS id,
    CASE WHEN regexp_full_match(j ->> '$.date', '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d')
        THEN try_strptime(j ->> '$.date', '%Y-%m-%d %H:%M:%S') END AS date,
    CASE WHEN json_type(j, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (j ->> '$.amount')::DOUBLE END AS amount,
    CASE WHEN json_type(j, '$.use_chip') = 'BOOLEAN'
        THEN (j ->> '$.use_chip') = 'true' END AS use_chip,
    {", ".join(f"j ->> '$.{name}' AS {name}" for name in MAX_TEXT_LENGTHS)}
FROM ({MESSAGE_OBJECTS})
"""

_TYPE_MISMATCH_PREDICATE = " OR ".join(
    f"({name} IS NULL AND json_type(j, '$.{name}') <> 'NULL')"
    for name in FIELDS
    if name not in MAX_TEXT_LENGTHS
)

MESSAGE_RECORDS = nullify_nan(f"""
SELECT *,
    CASE WHEN (j IS NULL AND octet_length(value) > 0) OR {_TYPE_MISMATCH_PREDICATE}
        THEN 'corrupt_json' END AS fault
FROM ({_MESSAGE_FIELDS})
""")

_CSV_CELL_PATTERN = '(?:"(?:[^"]|"")*"|[^,\\n]*)'

FILE_CELLS = rf"""
WITH lines AS (
    SELECT file_id, unnest(found) AS line, generate_subscripts(found, 1) - 1 AS record_no
    FROM (
        SELECT file_id, list_filter(
            regexp_extract_all(regexp_replace(content, '^\x{{FEFF}}', ''), '(?:"[^"]*"|[^"\n])+'),
            lambda line: line <> chr(13)) AS found
        FROM export_files
    )
), records AS (
    SELECT file_id, record_no, list_transform(
        regexp_extract_all(',' || regexp_replace(line, '\r$', ''), ',({_CSV_CELL_PATTERN})', 1),
        lambda cell: CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END
    ) AS cells
    FROM lines
)
SELECT r.file_id, r.record_no,
    {", ".join(f"{na_to_null(f'r.cells[list_position(h.cells, {n!r})]')} AS {n}" for n in FIELDS)},
    len(r.cells) > len(h.cells) AS extra_cells
FROM records r JOIN records h ON h.file_id = r.file_id AND h.record_no = 0
WHERE r.record_no > 0
"""

RESOLVED_LABELS = """
SELECT id, is_fraud FROM fraud_labels WHERE is_fraud IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY labelled_at DESC, is_fraud DESC) = 1
"""
