"""Long-tail merchant recommendations for each client."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.functions.clock import wall_clock
from cardledger.functions.text import place_name
from cardledger.operators.keyed import first_per_key, null_safe_join, top_n_per_key
from cardledger.operators.ordered import SlicedWindow
from cardledger.session import checkpoint_df, materialize_parquet
from cardledger.sources.datasets import load_history

EXCLUDED_TOP_MERCHANTS = 20
RANKS_PER_BLOCK = 1024


def recommend_merchants(
    txns: DataFrame, n: int = 5, exclude_top: int = EXCLUDED_TOP_MERCHANTS
) -> DataFrame:
    """Recommend ``n`` unvisited merchants per client, skipping the ``exclude_top`` most popular.

    Clients tend to shop where they have shopped before, so a merchant's score is the client's
    visits to its city times its share of that city's summed client counts. Overall client count
    breaks ties and fills any slots that the client's own cities cannot.

    This avoids a cross join of clients and merchants. If a client has visited ``k`` merchants in a
    city, its best unvisited ones are among that city's top ``k + n``, so only those are looked up.
    The null city contains all eligible merchants and supplies fallback candidates the same way.
    """
    txns = txns.dropna(subset=["client_id", "merchant_id"])
    visits = txns.groupBy("client_id", "merchant_id").agg(F.count("*").alias("visits"))
    visits = materialize_parquet(visits, "visits")
    candidates = checkpoint_df(_get_candidates_by_city(txns, visits, exclude_top))

    candidate_ranks = _get_candidate_ranks(visits, candidates, n)
    score = F.when(
        F.isnotnull("city"), F.col("visits") * (F.col("clients") / F.col("custom"))
    )
    unvisited = (
        null_safe_join(
            candidate_ranks, _rank_within_city(candidates), ["city", "place"]
        )
        .groupBy("client_id", "merchant_id")
        .agg(F.max(score).alias("appeal"), F.max("clients").alias("clients"))
        .join(visits, ["client_id", "merchant_id"], "left_anti")
    )
    rank_order = [F.desc("appeal"), F.desc("clients"), "merchant_id"]
    offers = top_n_per_key(unvisited, ["client_id"], rank_order, n, "offer_rank")
    return offers.select("client_id", "offer_rank", "merchant_id")


def _get_candidates_by_city(
    txns: DataFrame, visits: DataFrame, exclude_top: int
) -> DataFrame:
    """List each eligible merchant under both its most frequent city and the null city."""
    merchants = visits.groupBy("merchant_id").agg(F.count("*").alias("clients"))
    top_merchants = merchants.orderBy(F.desc("clients"), "merchant_id").limit(
        exclude_top
    )
    city_counts = txns.groupBy(
        "merchant_id", place_name(F.col("merchant_city")).alias("city")
    ).count()
    primary_cities = first_per_key(
        city_counts.dropna(), ["merchant_id"], [F.desc("count"), "city"]
    )
    exploded_city = F.explode(F.array_distinct(F.array("city", F.lit(None)))).alias(
        "city"
    )
    return (
        merchants.join(F.broadcast(top_merchants), "merchant_id", "left_anti")
        .join(primary_cities, "merchant_id", "left")
        .select("merchant_id", "clients", exploded_city)
    )


def _rank_within_city(candidates: DataFrame) -> DataFrame:
    """Add the zero-based rank in the city (``place``) and its summed client count (``custom``)."""
    candidates = candidates.withColumn("obscurity", -F.col("clients"))
    popularity_window = SlicedWindow(candidates, ["city"], ["obscurity", "merchant_id"])
    city_totals = candidates.groupBy("city").agg(F.sum("clients").alias("custom"))
    return null_safe_join(
        popularity_window.look_back(candidates, {"place": F.lit(1)}),
        city_totals,
        ["city"],
    )


def _get_candidate_ranks(visits: DataFrame, candidates: DataFrame, n: int) -> DataFrame:
    """Return the ranks (``place``) to look up per client and city, with the ``visits`` there."""
    fallback_rows = visits.select("client_id")
    client_cities = (
        null_safe_join(visits, candidates, ["merchant_id"])
        .unionByName(fallback_rows, allowMissingColumns=True)
        .groupBy("client_id", "city")
        .agg(
            F.sum("visits").alias("visits"),
            (F.count("merchant_id") + n - 1).alias("last"),
        )
    )
    # Generate ranks in blocks to bound array size for clients that visited most merchants.
    block_starts = F.sequence(F.lit(0), "last", F.lit(RANKS_PER_BLOCK))
    ranks = F.sequence("block", F.least(F.col("block") + RANKS_PER_BLOCK - 1, "last"))
    return client_cities.withColumn("block", F.explode(block_starts)).withColumn(
        "place", F.explode(ranks)
    )


def merchant_recommendations(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2024, 7, 1),
    n: int = 5,
) -> DataFrame:
    """Recommend long-tail merchants to each client based on transactions before ``cutoff``."""
    history = load_history(spark, data_dir).filter(F.col("date") < wall_clock(cutoff))
    return recommend_merchants(history, n)
