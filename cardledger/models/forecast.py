"""Forecast daily transaction counts per state for capacity planning and outage detection."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.operators.keyed import null_safe_join
from cardledger.session import checkpoint_df
from cardledger.sources.datasets import load_history

DAYS_PER_WEEK = 7
# Exponential decay factor: the weight of each week relative to the following week.
WEEKLY_DECAY = 0.75
# Prior weight, in rows, for shrinking a state's weekday seasonality towards the global pattern.
PATTERN_PRIOR_ROWS = 2000
# Growth is measured between the last two periods of this many weeks and damped when extrapolated.
GROWTH_WEEKS = 4
GROWTH_DAMPING = 0.5
MAX_GROWTH = 1.25


class _GlobalStats(NamedTuple):
    """Statistics across all states for the weeks before the forecast."""

    weight_of_weeks: float
    weekday_shares: list[float]
    growth: float


def forecast_volume(
    txns: DataFrame, start: date, days: int = 4 * DAYS_PER_WEEK
) -> DataFrame:
    """Forecast each state's daily count for ``days`` days from ``start``, using only earlier rows.

    The forecast is the product of the state's recent weekly level, its weekday seasonality and the
    global trend. The output also includes the actual count and a seasonal naive baseline: the count
    on the same weekday of the last observed week.
    """
    offset, count = F.col("offset"), F.col("count")
    with_offset = txns.withColumn(
        "offset", F.datediff(F.col("date").cast("date"), F.lit(start))
    )
    daily_counts = checkpoint_df(
        with_offset.filter(offset < days).groupBy("merchant_state", "offset").count()
    )
    history = daily_counts.filter(offset < 0)
    global_stats = _compute_global_stats(history)

    state_stats = history.groupBy("merchant_state").agg(
        F.sum(_decayed_count()).alias("rows"),
        _sum_by_weekday(_decayed_count()).alias("by_weekday"),
        _sum_by_weekday(F.when(_weeks_ago() == 0, count)).alias("last_week"),
    )
    level = F.col("rows") / global_stats.weight_of_weeks
    weekday_count = F.col("by_weekday")[_weekday()]
    global_share = F.lit(global_stats.weekday_shares)[_weekday()]
    seasonality = (weekday_count + PATTERN_PRIOR_ROWS * global_share) / (
        F.col("rows") + PATTERN_PRIOR_ROWS
    )
    weeks_after_level = offset / DAYS_PER_WEEK + 1 / (1 - WEEKLY_DECAY)
    trend = F.pow(
        F.lit(global_stats.growth), GROWTH_DAMPING * weeks_after_level / GROWTH_WEEKS
    )

    horizon = state_stats.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    )
    return null_safe_join(
        horizon, daily_counts, ["merchant_state", "offset"], "left"
    ).select(
        "merchant_state",
        F.date_add(F.lit(start), offset).alias("day"),
        F.coalesce(count, F.lit(0)).alias("actual_count"),
        F.col("last_week")[_weekday()].alias("baseline_count"),
        (level * seasonality * trend).alias("forecast_count"),
    )


def _compute_global_stats(history: DataFrame) -> _GlobalStats:
    period = F.floor(_weeks_ago() / GROWTH_WEEKS)
    first_offset, weekday_counts, recent_count, previous_count = history.agg(
        F.min("offset"),
        _sum_by_weekday(_decayed_count()),
        F.sum(F.when(period == 0, F.col("count"))),
        F.sum(F.when(period == 1, F.col("count"))),
    ).first()
    history_weeks = -(first_offset or -1) / DAYS_PER_WEEK
    growth = 1.0
    if history_weeks >= 2 * GROWTH_WEEKS and recent_count and previous_count:
        growth = min(max(recent_count / previous_count, 1 / MAX_GROWTH), MAX_GROWTH)
    return _GlobalStats(
        weight_of_weeks=(1 - WEEKLY_DECAY**history_weeks) / (1 - WEEKLY_DECAY),
        weekday_shares=[
            (count + 1) / (sum(weekday_counts) + DAYS_PER_WEEK)
            for count in weekday_counts
        ],
        growth=growth,
    )


def _weeks_ago() -> Column:
    return F.floor((-1 - F.col("offset")) / DAYS_PER_WEEK)


def _weekday() -> Column:
    return F.pmod("offset", F.lit(DAYS_PER_WEEK))


def _decayed_count() -> Column:
    return F.col("count") * F.pow(F.lit(WEEKLY_DECAY), _weeks_ago())


def _sum_by_weekday(value: Column) -> Column:
    """Return an aggregate expression that sums ``value`` into an array indexed by weekday."""
    weekday = _weekday()
    return F.array(
        *(
            F.coalesce(F.sum(F.when(weekday == d, value)), F.lit(0))
            for d in range(DAYS_PER_WEEK)
        )
    )


def state_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2024, 11, 1),
    days: int = 4 * DAYS_PER_WEEK,
) -> DataFrame:
    """Forecast each state's daily transaction count from ``start``, alongside the actuals."""
    return forecast_volume(load_history(spark, data_dir), start, days)
