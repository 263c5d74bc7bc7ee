"""Risk checks that compare each transaction with earlier ones for the same card or client."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.functions.clock import DAY, HOUR, interval_seconds, seconds_between
from cardledger.functions.money import to_cents, cents_to_total
from cardledger.functions.text import place_name
from cardledger.operators.keyed import first_per_key, null_safe_join
from cardledger.operators.ordered import EVENT_ORDER, SlicedWindow, with_previous_row
from cardledger.session import materialize_parquet
from cardledger.sources.datasets import load_history

_CARD_MERCHANT_KEYS = ["card_id", "merchant_id"]


def find_double_charges(txns: DataFrame, within_seconds: int = 120) -> DataFrame:
    """Find purchases made shortly after another with the same card, merchant and amount."""
    keys = [*_CARD_MERCHANT_KEYS, "amount"]
    purchases = (
        txns.filter(F.col("amount") > 0).dropna(subset=keys).select("id", "date", *keys)
    )
    return (
        with_previous_row(purchases, keys, EVENT_ORDER, ["id", "date"])
        .filter(_is_gap_within(within_seconds))
        .select("id", F.col("previous.id").alias("previous_id"), *keys, _gap_seconds())
    )


def find_state_hops(txns: DataFrame, within_seconds: int = HOUR) -> DataFrame:
    """Find transactions whose card was just used in another state, skipping null states."""
    state = place_name(F.col("merchant_state")).alias("state")
    txns_with_state = txns.select("id", "date", "card_id", state).dropna()
    previous = F.struct("id", "date", "state")
    return (
        SlicedWindow(txns, ["card_id"], EVENT_ORDER)
        .look_back(txns_with_state, latest={"previous": previous})
        .filter(
            (F.col("state") != F.col("previous.state")) & _is_gap_within(within_seconds)
        )
        .select(
            "id",
            F.col("previous.id").alias("previous_id"),
            "card_id",
            F.col("previous.state").alias("from_state"),
            F.col("state").alias("to_state"),
            _gap_seconds(),
        )
    )


def compute_card_velocity(txns: DataFrame) -> DataFrame:
    """Aggregate card activity over the 1-hour and 24-hour windows before each transaction."""
    card_txns = txns.filter(F.isnotnull("card_id")).select(
        "id", "date", "card_id", "amount"
    )
    activity = SlicedWindow(card_txns, ["card_id"], EVENT_ORDER).trailing(
        card_txns,
        totals={
            "count_1h": (F.lit(1), HOUR),
            "count_24h": (F.lit(1), DAY),
            "amount_24h": (to_cents(F.col("amount")), DAY),
        },
        latest={"last_use": F.col("date")},
    )
    return activity.select(
        "id",
        "card_id",
        "count_1h",
        "count_24h",
        cents_to_total(F.col("amount_24h")).alias("amount_24h"),
        seconds_between(F.col("last_use"), F.col("date")).alias("seconds_since_last"),
    )


def find_amount_outliers(
    txns: DataFrame, min_history: int = 20, deviations: float = 4.0
) -> DataFrame:
    """Find purchases more than ``deviations`` standard deviations above the client's prior mean."""
    purchases = txns.filter((F.col("amount") > 0) & F.isnotnull("client_id"))
    purchases = purchases.select("id", "date", "client_id", "amount")
    cents = to_cents(F.col("amount")).cast("decimal(12,0)")
    history = SlicedWindow(purchases, ["client_id"], EVENT_ORDER).look_back(
        purchases, {"prior_count": F.lit(1), "sum": cents, "squares": cents * cents}
    )
    count, total = F.col("prior_count"), F.col("sum")
    above_mean = (count >= max(min_history, 2)) & (cents * count > total)
    z_score = F.when(above_mean, _z_score(cents, count, total, F.col("squares")))
    outliers = history.withColumn("z_score", z_score).filter(
        F.col("z_score") > deviations
    )
    prior_mean = (total.cast("double") / count / 100).alias("prior_mean")
    return outliers.select(
        "id", "client_id", "amount", "prior_count", prior_mean, "z_score"
    )


def _z_score(
    value: Column, count: Column, total: Column, sum_squares: Column
) -> Column:
    """Compute an integer's z-score from a sample's exact sums, or null if the variance is zero.

    Squared deviations are computed exactly around the integer part of the mean. Doubles would cause
    catastrophic cancellation on large amounts and give a constant sample a small nonzero variance.
    """
    int_mean = F.call_function("div", total, count)
    remainder = (total % count).cast("bigint")
    sum_squared_devs = sum_squares - int_mean.cast("decimal(12,0)") * (
        total + remainder
    )
    variance = (sum_squared_devs.cast("double") - F.pow(remainder, 2) / count) / (
        count - 1
    )
    deviation = (value - int_mean).cast("double") - remainder / count
    return F.when(sum_squared_devs > 0, deviation / F.sqrt(variance))


def match_refunds(txns: DataFrame, within_days: int = 30) -> DataFrame:
    """Match each refund to the latest equal or larger purchase with the same card and merchant.

    Joining refunds to purchases would be quadratic on a high-volume card. Instead, both are
    exploded into a few amount bands, and share a band if and only if the purchase covers the
    refund. A window finds the latest prior purchase per band, and the latest of those is the match.
    """
    df = txns.select("id", "date", "amount", *_CARD_MERCHANT_KEYS)
    banded = materialize_parquet(_explode_amount_bands(df.dropna()), "refund-bands")
    purchase = F.when(~F.col("is_refund"), F.struct("date", "id", "amount"))
    candidates = (
        SlicedWindow(
            banded, [*_CARD_MERCHANT_KEYS, "band"], ["date", "is_refund", "id"]
        )
        .look_back(banded, latest={"previous": purchase})
        .filter(F.col("is_refund") & _is_gap_within(within_days * DAY))
    )
    matches = first_per_key(
        candidates.select("id", "previous"), ["id"], [F.desc("previous")]
    )
    return (
        df.filter(F.col("amount") < 0)
        .join(matches, "id", "left")
        .select(
            F.col("id").alias("refund_id"),
            (-F.col("amount")).alias("refund_amount"),
            *(
                F.col("previous")[c].alias(f"purchase_{c}")
                for c in ("id", "date", "amount")
            ),
        )
    )


def _explode_amount_bands(df: DataFrame) -> DataFrame:
    """Explode refunds, and purchases large enough to cover one, into one row per ``band``.

    Amounts map to integer ``size`` values such that a purchase covers a refund if its size is
    greater, i.e. it has a 1 at the highest differing bit. A band encodes a bit position and the
    prefix above it. A purchase gets one band per set bit, and a refund one per unset bit.
    """
    is_refund = F.col("amount") < 0
    abs_cents = to_cents(F.abs("amount"))
    bounds = df.filter(is_refund).groupBy(*_CARD_MERCHANT_KEYS)
    bounds = bounds.agg(F.min(abs_cents).alias("least"), F.max(abs_cents).alias("most"))
    # Only amounts between a group's min and max refund need to be distinguished, so a typical
    # group with a single refund has a single band.
    size = F.least(abs_cents, "most") - F.col("least") + (~is_refund).cast("int")
    num_bits = F.length(F.bin(F.col("most") - F.col("least") + 1))
    return (
        null_safe_join(df.filter(F.col("amount") != 0), bounds, _CARD_MERCHANT_KEYS)
        .withColumns({"is_refund": is_refund, "size": size})
        .filter(F.col("size") >= 0)
        .withColumn("place", F.explode(F.sequence(F.lit(0), num_bits - 1)))
        .filter("(getbit(size, place) = 0) = is_refund")
        .withColumn("band", F.expr("shiftleft(shiftright(size, place) | 1, place)"))
        .select(*df.columns, "is_refund", "band")
    )


def _is_gap_within(limit_seconds: int) -> Column:
    return F.col("date") - F.col("previous.date") <= interval_seconds(limit_seconds)


def _gap_seconds() -> Column:
    return seconds_between(F.col("previous.date"), F.col("date")).alias("gap_seconds")


def double_charges(
    spark: SparkSession, data_dir: str, within_seconds: int = 120
) -> DataFrame:
    """Find purchases charged twice under different ids, which deduplication by id misses."""
    return find_double_charges(load_history(spark, data_dir), within_seconds)


def card_state_hops(
    spark: SparkSession, data_dir: str, within_seconds: int = HOUR
) -> DataFrame:
    """Flag transactions whose card was just used in another state, a sign of a cloned card."""
    return find_state_hops(load_history(spark, data_dir), within_seconds)


def card_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each transaction's trailing 1-hour and 24-hour card activity for risk rules."""
    return compute_card_velocity(load_history(spark, data_dir))


def client_amount_outliers(
    spark: SparkSession, data_dir: str, min_history: int = 20, deviations: float = 4.0
) -> DataFrame:
    """Flag purchases far above their client's earlier spending."""
    return find_amount_outliers(load_history(spark, data_dir), min_history, deviations)


def refund_matching(
    spark: SparkSession, data_dir: str, within_days: int = 30
) -> DataFrame:
    """Match each refund to the purchase it most likely reverses, keeping unmatched refunds."""
    return match_refunds(load_history(spark, data_dir), within_days)
