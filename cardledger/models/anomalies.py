"""Unsupervised anomaly scoring for transactions."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardledger.functions.clock import DAY, HOURS_PER_DAY, hour_of_day, seconds_between
from cardledger.functions.money import log_purchase
from cardledger.functions.text import place_name
from cardledger.operators.keyed import null_safe_join
from cardledger.operators.ordered import EVENT_ORDER, SlicedWindow
from cardledger.sources.datasets import load_history

# Prior weight, in purchases, for shrinking a client's statistics towards the global baseline.
PRIOR_PURCHASES = 5
# Log amounts are modelled with Student's t, so an extreme amount does not dominate the score.
TAIL_DEGREES_OF_FREEDOM = 8


def score_anomalies(txns: DataFrame) -> DataFrame:
    """Return each ``id`` with a ``score`` summing hour, amount, location and velocity surprisal.

    Surprisal is in nats. The hour is compared with all transactions, the amount and location with
    the client's, and the time since last use with the card's. Null components contribute zero.
    """
    features = txns.select(
        "id",
        "date",
        "client_id",
        "card_id",
        hour_of_day(F.col("date")).alias("hour"),
        log_purchase(F.col("amount")).alias("size"),
        place_name(F.col("merchant_state")).alias("state"),
    )
    hour_surprisal, global_mean, global_variance = _compute_global_baseline(features)

    squared_z_score = F.pow(F.col("size") - F.col("size_mean"), 2) / F.col(
        "size_variance"
    )
    amount_surprisal = (
        (TAIL_DEGREES_OF_FREEDOM + 1)
        / 2
        * F.log1p(squared_z_score / TAIL_DEGREES_OF_FREEDOM)
    )
    # Score the probability of a gap this short, modelling card usage as a Poisson process.
    gap_seconds = seconds_between(F.col("last_use"), F.col("date")) + 1
    velocity_surprisal = -F.log(-F.expm1(-gap_seconds / F.col("usual_pause")))

    card_window = SlicedWindow(features, ["card_id"], EVENT_ORDER)
    enriched = card_window.look_back(features, latest={"last_use": F.col("date")})
    enriched = null_safe_join(
        enriched, _compute_card_baselines(features), ["card_id"], "left"
    )
    client_baselines = _compute_client_baselines(features, global_mean, global_variance)
    enriched = null_safe_join(
        enriched, client_baselines, ["client_id", "state"], "left"
    )
    components = (
        hour_surprisal,
        amount_surprisal,
        F.col("place_surprise"),
        velocity_surprisal,
    )
    return enriched.select("id", sum(map(_coalesce_zero, components)).alias("score"))


def _compute_global_baseline(features: DataFrame) -> tuple[Column, float, float]:
    """Return the hour surprisal column and the global mean and variance of log amounts."""
    stats = (
        features.rollup("hour")
        .agg(F.count("*"), F.avg("size"), F.var_pop("size"))
        .collect()
    )
    counts = {hour: count for hour, count, *_ in stats}
    mean, variance = next(
        (moments for hour, _, *moments in stats if hour is None), (None, None)
    )
    surprisals = [
        math.log((counts.get(None, 0) + HOURS_PER_DAY) / (counts.get(hour, 0) + 1))
        for hour in range(HOURS_PER_DAY)
    ]
    return F.lit(surprisals)[F.col("hour")], mean or 0.0, variance or 1.0


def _compute_card_baselines(features: DataFrame) -> DataFrame:
    """Compute the mean number of seconds between transactions for each card."""
    lifetime = seconds_between(F.min("date"), F.max("date")) + DAY
    by_card = features.dropna(subset="card_id").groupBy("card_id")
    return by_card.agg((lifetime / F.count("*")).alias("usual_pause"))


def _coalesce_zero(value: Column) -> Column:
    return F.coalesce(value, F.lit(0.0))


def _compute_client_baselines(
    features: DataFrame, global_mean: float, global_variance: float
) -> DataFrame:
    """Compute each client's smoothed log-amount mean and variance, and surprisal for each state."""
    deviation = F.col("size") - global_mean
    state_stats = (
        features.dropna(subset="client_id")
        .groupBy("client_id", "state")
        .agg(
            F.count("state").alias("visits"),
            F.count(deviation).alias("purchases"),
            _coalesce_zero(F.sum(deviation)).alias("offsets"),
            _coalesce_zero(F.sum(deviation * deviation)).alias("squares"),
        )
    )
    client_window = Window.partitionBy("client_id")
    visit_count, purchase_count, sum_deviations, sum_squares = (
        F.sum(name).over(client_window)
        for name in ("visits", "purchases", "offsets", "squares")
    )
    weight = purchase_count + PRIOR_PURCHASES
    smoothed_sum_squares = (
        sum_squares
        - sum_deviations * sum_deviations / weight
        + PRIOR_PURCHASES * global_variance
    )
    return state_stats.select(
        "client_id",
        "state",
        (global_mean + sum_deviations / weight).alias("size_mean"),
        (smoothed_sum_squares / weight).alias("size_variance"),
        F.log(F.try_divide(visit_count, "visits")).alias("place_surprise"),
    )


def anomaly_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for every stored transaction to prioritise reviews."""
    return score_anomalies(load_history(spark, data_dir))
