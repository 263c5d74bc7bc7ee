"""Skew-tolerant per-key ranking and join helpers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS_SETTING = "spark.cardledger.maxBroadcastRows"
MAX_BROADCAST_ROWS = 500_000


def can_broadcast(spark: SparkSession, row_count: int) -> bool:
    """Check whether ``row_count`` narrow rows (a key and a few numbers) can be broadcast."""
    return row_count <= int(
        spark.conf.get(MAX_BROADCAST_ROWS_SETTING, str(MAX_BROADCAST_ROWS))
    )


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if ``row_count`` is within the threshold."""
    return F.broadcast(df) if can_broadcast(df.sparkSession, row_count) else df


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_col``.

    Spark also applies the limit before the shuffle (up to its ``windowGroupLimitThreshold``),
    so even a hot key shuffles at most ``n`` rows per map task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(f"`{rank_col}` <= {int(n)}")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key."""
    return top_n_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def null_safe_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` on ``keys``, treating null keys as equal.

    AQE splits a skewed partition only if both join sides come directly from a shuffle. A plain join
    would prevent that by reusing the partitioning of the aggregation that produced ``lookup_df``.
    Null-safe keys force a new shuffle, which is cheap with one row per key.
    """
    key_aliases = {key: f"_fact_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def prefilter_by_keys(
    history: DataFrame, batch_keys: DataFrame, batch_row_count: int
) -> DataFrame:
    """Filter ``history`` to the batch's keys with a broadcast semi join to shrink a later shuffle.

    This is only an optimisation. If the batch is too large to broadcast, ``history`` is returned
    unfiltered and is shuffled in full.
    """
    if not can_broadcast(history.sparkSession, batch_row_count):
        return history
    return null_safe_join(
        history, F.broadcast(batch_keys), batch_keys.columns, "left_semi"
    )
