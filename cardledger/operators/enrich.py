"""The processing timestamp and calendar columns added during ingestion."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.functions.clock import (
    day_of_week,
    hour_of_day,
    month_of_year,
    wall_clock,
)
from cardledger.schema import PROCESSING_TS_COL


def with_processing_timestamp(
    df: DataFrame, processing_time: datetime | None = None
) -> DataFrame:
    """Add one timestamp for the whole batch: ``processing_time`` if given, else the current time.

    Streaming queries use the checkpointed batch time, so a retried batch gets the same value.
    """
    timestamp = (
        F.localtimestamp() if processing_time is None else wall_clock(processing_time)
    )
    return df.withColumn(PROCESSING_TS_COL, timestamp)


def calendar_columns() -> dict[str, Column]:
    """Return the hour, weekday and month of the event time ``date``, keyed by column name."""
    event_time = F.col("date")
    return {
        "hour_of_day": hour_of_day(event_time),
        "day_of_week": day_of_week(event_time),
        "month": month_of_year(event_time),
    }


def with_calendar(df: DataFrame) -> DataFrame:
    """Add the ``calendar_columns``, overwriting any that already exist."""
    return df.withColumns(calendar_columns())
