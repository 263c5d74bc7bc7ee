"""Parse the string cells of a CSV export into typed values.

Malformed cells become null instead of failing the job. Spark's casts alone are too lenient for
that (they accept ``5d`` as a number and ``2024`` as a date), so values are validated with a regex
before casting.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardledger.functions.text import normalize_label

# Strings that pandas treats as missing values by default.
NA_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_INTEGER = r"^[+-]?\d++\z"
_NUMBER = r"^[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_FALSE = r"^(?i:false|[+-]?(?:0++\.?0*+|\.0++)(?:e[+-]?\d++)?)\z"
_ISO_DATE = (
    r"^((?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d(?::\d\d)?)?)"
    r"(?:(?<=:\d\d:\d\d)\.\d++)?"
    r"(?:Z|[+-]\d\d:\d\d)?\z"
)
_MONTH_FIRST_DATE = r"^(\d\d?)/(\d\d?)/((?!0000)\d{4})((?: \d\d?:\d\d(?::\d\d)?)?)\z"


def nullify_na(cell: Column) -> Column:
    """Replace empty strings and exact NA token matches with null."""
    return F.when(~cell.isin(*NA_TOKENS), cell)


def to_text(cell: Column) -> Column:
    """Cast an identifier or location to string, preserving case, spaces and leading zeros."""
    return nullify_na(cell.cast("string"))


def to_int(cell: Column) -> Column:
    """Parse digits with an optional sign as a 64-bit integer."""
    trimmed = F.trim(cell)
    return F.when(trimmed.rlike(_INTEGER), trimmed.try_cast("bigint"))


def parse_currency(cell: Column) -> Column:
    """Strip any ``$`` signs and parse the amount as a double, without rounding."""
    cleaned = F.replace(F.trim(cell), F.lit("$"))
    return F.when(cleaned.rlike(_NUMBER), cleaned.try_cast("double"))


def parse_timestamp(cell: Column, formats: Sequence[str] = ()) -> Column:
    """Parse an ISO or ``M/d/yyyy`` date with an optional time as ``timestamp_ntz``.

    Fractional seconds and time zone offsets are dropped without rounding or conversion.
    ``formats`` lists fallback Spark datetime patterns to try, in order.
    """
    trimmed = F.trim(cell)
    iso = F.regexp_extract(trimmed, _ISO_DATE, 1)
    month_first = F.when(
        trimmed.rlike(_MONTH_FIRST_DATE),
        F.regexp_replace(trimmed, _MONTH_FIRST_DATE, "$3-$1-$2$4"),
    )
    # Failed casts throw internally, which is slow, so only cast values that matched a pattern.
    return F.coalesce(
        F.nullif(iso, F.lit("")).try_cast("timestamp_ntz"),
        month_first.try_cast("timestamp_ntz"),
        *(_parse_with_pattern(trimmed, pattern) for pattern in formats),
    )


def _parse_with_pattern(text: Column, pattern: str) -> Column:
    # try_to_timestamp applies the session time zone, and to_timestamp_ntz raises on invalid input.
    options = {"timestampNTZFormat": pattern, "sep": "\x1f"}
    return F.from_csv(text, "time timestamp_ntz", options)["time"]


def to_flag(cell: Column, true_values: Sequence[str] | None = None) -> Column:
    """Parse a cell as a boolean.

    By default only ``false`` and zero are false; anything else, including a missing value, is true.
    If ``true_values`` (lowercase) is given, only those are true and missing values stay null.
    """
    if true_values is not None:
        return normalize_label(nullify_na(cell)).isin(*true_values)
    return ~F.trim(cell).rlike(_FALSE).eqNullSafe(True)
