"""Row-level table constraints: required fields, text lengths and amount range."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.schema import (
    AMOUNT_TYPE,
    FIELDS,
    REJECT_REASON_COL,
    RECORD_COL,
    REQUIRED_FIELDS,
    MAX_TEXT_LENGTHS,
)

# The smallest absolute value that overflows the amount column's precision after rounding.
_AMOUNT_OVERFLOW_THRESHOLD = 99_999_999.995


def _field(name: str) -> Column:
    return F.col(f"{RECORD_COL}.{name}")


def _within_length_limit(name: str) -> Column:
    return F.length(F.rtrim(_field(name))) <= MAX_TEXT_LENGTHS[name]


def _cast_to_table_type(name: str) -> Column:
    if name in MAX_TEXT_LENGTHS:
        return F.when(
            _within_length_limit(name),
            F.substring(_field(name), 1, MAX_TEXT_LENGTHS[name]),
        )
    return _field(name).try_cast(AMOUNT_TYPE) if name == "amount" else _field(name)


def null_violations() -> list[Column]:
    """Return one expression per required field: the reject reason if it is missing, else null."""
    return [F.when(_field(name).isNull(), f"null_{name}") for name in REQUIRED_FIELDS]


def bound_violations() -> list[Column]:
    """Return one expression per size limit: the reject reason if it is exceeded, else null."""
    overflow = F.abs(_field("amount")) >= _AMOUNT_OVERFLOW_THRESHOLD
    length_violations = [
        F.when(~_within_length_limit(name), f"too_long_{name}")
        for name in MAX_TEXT_LENGTHS
    ]
    return [*length_violations, F.when(overflow, "amount_overflow")]


def check_not_null(records: DataFrame) -> DataFrame:
    """Flag records with a null id or date, preserving any existing reject reason."""
    return records.withColumn(
        REJECT_REASON_COL, F.coalesce(REJECT_REASON_COL, *null_violations())
    )


def check_bounds(records: DataFrame) -> DataFrame:
    """Flag records with overlong text (ignoring trailing spaces) or an out-of-range amount."""
    return records.withColumn(
        REJECT_REASON_COL, F.coalesce(REJECT_REASON_COL, *bound_violations())
    )


def conform_to_table(records: DataFrame) -> DataFrame:
    """Cast each record to the table schema.

    Amounts are rounded to cents, half away from zero, and spaces past a length limit are truncated.
    Values that do not fit become null, so the constraint checks must run first.
    """
    return records.withColumn(
        RECORD_COL,
        F.struct(*(_cast_to_table_type(name).alias(name) for name in FIELDS)),
    )


def screen(records: DataFrame) -> DataFrame:
    """Validate records, flag each one's first violation and cast them to the table schema."""
    return conform_to_table(check_bounds(check_not_null(records)))
