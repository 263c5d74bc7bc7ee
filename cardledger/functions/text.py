"""Locale-independent text normalisation that only changes spaces and ASCII letters."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

ONLINE_CITY = "ONLINE"


def normalize_label(text: Column) -> Column:
    """Trim surrounding spaces and lowercase ASCII letters."""
    return F.translate(F.trim(text), ascii_uppercase, ascii_lowercase)


def place_name(text: Column) -> Column:
    """Trim a city or state name and uppercase its ASCII letters, returning null if blank."""
    trimmed = F.trim(text)
    return F.when(trimmed != "", F.translate(trimmed, ascii_lowercase, ascii_uppercase))


def is_online(city: Column) -> Column:
    """Check whether the merchant city indicates an online transaction. Never returns null."""
    return place_name(city).eqNullSafe(ONLINE_CITY)


def repair_zip(zip_code: Column) -> Column:
    """Repair a ZIP code that was parsed as a number.

    ``2134.0`` and ``2134`` become ``02134``. Values in any other format are unchanged.
    """
    digits = F.regexp_extract(zip_code, r"^(\d{3,5})(?:\.0)?\z", 1)
    return F.when(digits != "", F.lpad(digits, 5, "0")).otherwise(zip_code)
