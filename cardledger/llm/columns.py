"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_or_empty(text_col: str) -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(text_col), F.lit(""))


def valid_text(text_col: str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 sequences with U+FFFD."""
    return F.make_valid_utf8(text_or_empty(text_col))


def text_sha256(text_col: str) -> Column:
    """Return the 32-byte SHA-256 digest, used in place of the full text in shuffles."""
    return F.unhex(F.sha2(text_or_empty(text_col), 256))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` uses it, even inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def total(values: Column) -> Column:
    """Return the sum of a numeric array as a double."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def prefix_sums(values: Column) -> Column:
    """Return the prefix sums of an integer array.

    Uses a Hillis-Steele scan, doubling the stride at each step. Appending one sum at a time
    would copy the array for each element.
    """

    def scan_step(sums: Column, step: Column) -> Column:
        stride = F.pow(F.lit(2), step).cast("int")
        return F.transform(sums, lambda x, i: x + F.zeroifnull(F.get(sums, i - stride)))

    def scan(items: Column) -> Column:
        last_step = F.log2(F.size(items) + 1).cast("int")
        return F.aggregate(F.sequence(F.lit(0), last_step), items, scan_step)

    return let(values, scan)
