"""Column expressions for exact monetary totals and their ratios."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

TOTAL_TYPE = "decimal(20,2)"


def cast_to_total(amount: Column | str) -> Column:
    """Cast an amount to ``TOTAL_TYPE``, replacing null with 0."""
    return F.coalesce(amount, F.lit(0)).cast(TOTAL_TYPE)


def total(amount: Column | str = "amount") -> Column:
    """Sum the non-null amounts in a group, returning 0 if there are none."""
    return cast_to_total(F.sum(amount))


def purchase_total() -> Column:
    """Sum the positive amounts in a group."""
    return total(F.when(F.col("amount") > 0, F.col("amount")))


def refund_total() -> Column:
    """Sum the absolute values of the negative amounts in a group."""
    return total(F.when(F.col("amount") < 0, -F.col("amount")))


def to_cents(amount: Column) -> Column:
    """Convert a stored amount to integer cents, which are much faster to sum than decimals."""
    return (amount * 100).cast("bigint")


def cents_to_total(cents: Column) -> Column:
    """Convert integer cents to a ``TOTAL_TYPE`` amount."""
    return cast_to_total(cents.cast("decimal(20,0)") * Decimal("0.01"))


def log_purchase(amount: Column) -> Column:
    """Return the natural logarithm of the amount if it is positive, otherwise null."""
    return F.when(amount > 0, F.log(amount.cast("double")))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as a double, or null unless ``denominator`` is positive."""
    return F.when(
        denominator > 0, numerator.cast("double") / denominator.cast("double")
    )
