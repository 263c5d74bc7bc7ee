"""Date and time helpers for ``timestamp_ntz`` columns.

Transaction timestamps have no time zone. ``date_trunc``, ``date_format`` and ``timestampdiff``
apply the session time zone, shifting values in a daylight-saving gap. These helpers avoid that.
"""

from datetime import datetime

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from cardledger.schema import CHUNK_INTERVAL_DAYS

MINUTE = 60
HOUR = 60 * MINUTE
HOURS_PER_DAY = 24
DAY = HOURS_PER_DAY * HOUR


def wall_clock(moment: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def interval_seconds(seconds: int) -> Column:
    """Return an interval literal for timestamp arithmetic and duration comparisons."""
    return F.expr(f"INTERVAL '{int(seconds)}' SECOND")


def seconds_between(earlier: Column, later: Column) -> Column:
    """Return the seconds from ``earlier`` to ``later``, truncated to an integer."""
    return (later - earlier).cast("bigint")


def epoch_day(time: Column) -> Column:
    """Return the number of days since 1970-01-01."""
    return F.unix_date(time.cast("date"))


def second_number(time: Column) -> Column:
    """Return the number of seconds since 1970-01-01, rounded down."""
    second_of_day = F.hour(time) * HOUR + F.minute(time) * MINUTE + F.second(time)
    return epoch_day(time).cast("bigint") * DAY + second_of_day


def floor_time(time: Column, bucket_seconds: int) -> Column:
    """Round ``time`` down to the start of its bucket, with buckets aligned to midnight."""
    midnight = time.cast("date").cast("timestamp_ntz")
    bucket_index = F.floor(seconds_between(midnight, time) / bucket_seconds)
    return midnight + interval_seconds(bucket_seconds) * bucket_index


def month_start(time: Column) -> Column:
    """Return the first day of the calendar month."""
    return F.trunc(time.cast("date"), "month")


def month_index(time: Column) -> Column:
    """Return an index that increases by one each calendar month."""
    return F.year(time) * 12 + F.month(time)


def chunk_start(time: Column) -> Column:
    """Return the start date of the table chunk containing ``time``, aligned to 1970-01-01."""
    return F.date_sub(
        time.cast("date"), F.pmod(epoch_day(time), F.lit(CHUNK_INTERVAL_DAYS))
    )


def format_chunk_start(moment: datetime) -> str:
    """Return a datetime's ``chunk_start`` as ``yyyy-MM-dd``, as used in chunk folder names."""
    day = np.datetime64(moment.date())
    return str(day - day.astype(int) % CHUNK_INTERVAL_DAYS)


def format_timestamp(time: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    return F.substring_index(time.cast("string"), ".", 1)


def hour_of_day(time: Column) -> Column:
    """Return the hour of the day, from 0 to 23."""
    return F.hour(time)


def day_of_week(time: Column) -> Column:
    """Return the day of the week, from 1 (Sunday) to 7 (Saturday)."""
    return F.dayofweek(time)


def month_of_year(time: Column) -> Column:
    """Return the month of the year, from 1 to 12."""
    return F.month(time)
