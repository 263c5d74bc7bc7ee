"""Skew-aware exact deduplication using only DataFrame operations.

Misra-Gries sketches built in the scan tasks identify candidate heavy-hitter digests. An exact count
verifies them and selects the id to keep for each. The result is broadcast, so those duplicates are
resolved map-side. All other digests are too rare to cause skew and are shuffled as usual.

Texts are compared by SHA-256 without normalisation, except that null is treated as empty.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardledger.llm.columns import text_sha256
from cardledger.llm.runtime import save
from cardledger.operators.keyed import first_per_key
from cardledger.session import parallelism

MIN_COUNTERS, MAX_COUNTERS = 4_096, 500_000
COUNTERS_PER_PARTITION = 16
SUMMARIES_PER_MERGE = 256


def find_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    counters: int | None = None,
) -> DataFrame:
    """Return each row's id, ``keep_id``, ``group_size``, ``kept`` flag and binary ``digest``.

    The largest id in each duplicate group is kept; a null id is kept only if there is no other.
    Repeated rows are each counted and reported with the same result. Other columns are ignored,
    and empty input returns no rows. ``counters`` affects only the query plan (see
    ``aggregate_heavy_hitters``).
    """
    digests = _compute_digests(docs, id_col, text_col)
    hot_keys = F.broadcast(aggregate_heavy_hitters(digests, counters))
    window = Window.partitionBy("digest")
    shuffled = digests.join(hot_keys, "digest", "left_anti").withColumns(
        {"keep_id": F.max("id").over(window), "group_size": F.count("*").over(window)}
    )
    is_kept = F.col("id").eqNullSafe(F.col("keep_id")).alias("kept")
    result = digests.join(hot_keys, "digest").unionByName(shuffled)
    return result.select(
        F.col("id").alias(id_col), "keep_id", "group_size", is_kept, "digest"
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    counters: int | None = None,
) -> DataFrame:
    """Return the full rows that ``find_exact_duplicates`` keeps, one per distinct text."""
    hot_keys = F.broadcast(
        aggregate_heavy_hitters(_compute_digests(docs, id_col, text_col), counters)
    )
    rows = docs.select(id_col, text_sha256(text_col), F.struct("*")).toDF(
        "id", "digest", "row"
    )
    candidates = rows.join(hot_keys, "digest", "left").filter(
        "group_size IS NULL OR id <=> keep_id"
    )
    return first_per_key(candidates, ["digest"], [F.desc("id")]).select("row.*")


def aggregate_heavy_hitters(
    digests: DataFrame, counters: int | None = None
) -> DataFrame:
    """Compute the exact ``keep_id`` and ``group_size`` per heavy hitter in ``(id, digest)`` rows.

    Return at most ``counters`` digests, including all with more than ``8 / counters`` of the rows.
    By default, that threshold is at most half the average shuffle partition size.
    """
    if counters is None:
        target_counters = COUNTERS_PER_PARTITION * parallelism(digests.sparkSession)
        counters = min(MAX_COUNTERS, max(MIN_COUNTERS, target_counters))
    keyed = digests.withColumn("key", F.xxhash64("digest"))
    heavy_hitters = (
        keyed.join(F.broadcast(_misra_gries(keyed, counters)), "key", "left_semi")
        .groupBy("digest")
        .agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
        .filter(F.col("group_size") > max(1, digests.count() // counters))
    )
    return save(heavy_hitters, "heavy-digests")


def _misra_gries(keyed: DataFrame, counters: int) -> DataFrame:
    """Return candidate heavy-hitter keys by merging the per-task Misra-Gries summaries.

    Spark's ``approx_top_k`` state is a Misra-Gries summary: when the counters are all in use, each
    is decremented by their median and those that reach zero are evicted (Anderson et al., "A
    high-performance algorithm for identifying frequent items in data streams", 2017). Only
    summaries are shuffled. They are merged in two levels so that no task reads them all: counts are
    summed by key and the largest are kept (Agarwal et al., "Mergeable summaries", 2012).
    """
    merge_group = F.floor(F.spark_partition_id() / SUMMARIES_PER_MERGE).alias(
        "neighbours"
    )
    return (
        keyed.select("key", merge_group)
        .groupBy("neighbours")
        .agg(F.expr(f"approx_top_k(key, {counters}, {counters})").alias("summary"))
        .select(F.inline("summary"))
        .groupBy(F.col("item").alias("key"))
        .agg(F.sum("count").alias("counter"))
        .orderBy(F.desc("counter"), "key")
        .limit(counters)
    )


def _compute_digests(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return save(
        docs.select(id_col, text_sha256(text_col)).toDF("id", "digest"), "digests"
    )
