"""Parse each input format into typed records.

``from_cells``, ``from_messages`` and ``from_fields`` preserve all input rows and columns, and add
the ``record`` struct and a ``reject_reason``. They never shuffle and also support streaming input.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.functions import cells, messages
from cardledger.schema import FIELDS, REJECT_REASON_COL, RECORD_COL, MAX_TEXT_LENGTHS

CORRUPT_JSON_REASON = "corrupt_json"
CSV_ERROR_REASONS = ("broken_quotes", "extra_cells")
PARSE_ERROR_REASONS = (*CSV_ERROR_REASONS, "bad_id", "bad_date", "bad_amount")

_TOKEN_PARSERS = {
    "id": messages.token_to_int,
    "date": messages.token_to_timestamp,
    "amount": messages.token_to_number,
    "use_chip": messages.token_to_flag,
}


class ValidationResult(NamedTuple):
    """Valid rows, and rejected rows with their ``reject_reason``."""

    ok: DataFrame
    rejected: DataFrame


def split_by_reason(rows: DataFrame) -> ValidationResult:
    """Split rows into valid and rejected based on whether ``reject_reason`` is null."""
    return ValidationResult(
        rows.filter(F.isnull(REJECT_REASON_COL)).drop(REJECT_REASON_COL),
        rows.filter(F.isnotnull(REJECT_REASON_COL)),
    )


def add_pushdown_barrier(rows: DataFrame, *columns: str) -> DataFrame:
    """Block predicate pushdown on expensive columns so downstream filters do not recompute them.

    Spark inlines a column's expression into a filter to push it down, but not through a generator.
    """
    other_cols = [name for name in rows.columns if name not in columns]
    return rows.select(*other_cols, F.inline(F.array(F.struct(*columns))))


def flatten_struct(
    rows: DataFrame, column: str = RECORD_COL, keep: Sequence[str] = ()
) -> DataFrame:
    """Flatten a struct into top-level columns, dropping all other columns not listed in ``keep``."""
    return rows.select(*keep, f"{column}.*")


def nan_to_null(name: str, value: Column) -> Column:
    """Replace the exact string ``nan`` in a text field, or NaN in ``amount``, with null."""
    if name in MAX_TEXT_LENGTHS:
        return F.when(value != "nan", value)
    return F.when(~F.isnan(value), value) if name == "amount" else value


def _build_record_struct(values: dict[str, Column]) -> Column:
    return F.struct(*(values[name].alias(name) for name in FIELDS))


def from_fields(rows: DataFrame) -> DataFrame:
    """Build records from rows that already have the ten typed fields."""
    values = {name: nan_to_null(name, F.col(name)) for name in FIELDS}
    return rows.withColumns(
        {
            RECORD_COL: _build_record_struct(values),
            REJECT_REASON_COL: F.lit(None).cast("string"),
        }
    )


def from_cells(
    raw: DataFrame,
    date_formats: Sequence[str] = (),
    true_values: Sequence[str] | None = None,
) -> DataFrame:
    """Parse records from the ten string columns of a CSV export.

    Rows whose id, date or amount is present but unparseable are rejected as ``bad_<field>``. If the
    input has ``CSV_ERROR_REASONS`` columns, flagged rows are also rejected, because their cells may
    be misaligned.
    """
    values = {name: cells.to_text(F.col(name)) for name in MAX_TEXT_LENGTHS} | {
        "id": cells.to_int(F.col("id")),
        "date": cells.parse_timestamp(F.col("date"), date_formats),
        "amount": cells.parse_currency(F.col("amount")),
        "use_chip": cells.to_flag(F.col("use_chip"), true_values),
    }
    reject_reasons = [
        F.when(F.col(name), name) for name in CSV_ERROR_REASONS if name in raw.columns
    ]
    for name in ("id", "date", "amount"):
        parse_failed = (
            F.col(RECORD_COL)[name].isNull() & cells.nullify_na(F.col(name)).isNotNull()
        )
        reject_reasons.append(F.when(parse_failed, f"bad_{name}"))
    records = add_pushdown_barrier(
        raw.withColumn(RECORD_COL, _build_record_struct(values)), RECORD_COL
    )
    return records.withColumn(REJECT_REASON_COL, F.coalesce(*reject_reasons))


def from_messages(topic: DataFrame) -> DataFrame:
    """Parse records from the ``value`` bytes of topic messages.

    A payload that is not a single JSON object, or has a field of the wrong type, is rejected as
    ``corrupt_json``; its valid fields are still decoded. An empty payload yields an all-null record.
    """
    tokens = {name: F.col(f"_token_{name}") for name in FIELDS}
    values = {name: F.col(f"_value_{name}") for name in FIELDS}
    typed_cols = {
        f"_value_{name}": _TOKEN_PARSERS.get(name, messages.token_to_text)(tokens[name])
        for name in FIELDS
    }
    is_corrupt = ~F.col("_is_object") & (F.length("value") > 0)
    for name in _TOKEN_PARSERS:
        is_corrupt |= tokens[name].isNotNull() & values[name].isNull()
    record = _build_record_struct(
        {name: nan_to_null(name, value) for name, value in values.items()}
    )
    records = (
        _with_tokens(topic)
        .withColumns(typed_cols)
        .select(
            *topic.columns,
            record.alias(RECORD_COL),
            F.when(is_corrupt, CORRUPT_JSON_REASON).alias(REJECT_REASON_COL),
        )
    )
    return add_pushdown_barrier(records, RECORD_COL, REJECT_REASON_COL)


def _with_tokens(topic: DataFrame) -> DataFrame:
    """Add ``_is_object`` and each field's token. Plain-format messages skip full JSON parsing."""
    text = F.col("_text")
    parts = F.col("_pieces")
    fields = F.col("_fields")
    is_plain = messages.is_plain(parts)
    tokens = {
        f"_token_{name}": F.coalesce(
            messages.get_plain_token(parts, name),
            messages.get_parsed_token(fields, name),
        )
        for name in FIELDS
    }
    return (
        topic.withColumn("_text", messages.payload_to_text(F.col("value")))
        .withColumn("_pieces", messages.split_plain(text))
        .withColumn("_parsed", messages.parse_fields(F.when(~is_plain, text)))
        .withColumn("_fields", messages.extract_single_object(F.col("_parsed")))
        .withColumns(tokens | {"_is_object": is_plain | fields.isNotNull()})
    )
