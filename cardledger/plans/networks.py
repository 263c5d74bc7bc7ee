"""Graph analytics on clients linked by shared cards and merchants linked by shared clients."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.operators.graph import (
    connected_components,
    find_nearest_sources,
    page_rank,
)
from cardledger.operators.keyed import null_safe_join
from cardledger.operators.labels import resolve_labels
from cardledger.operators.ordered import EVENT_ORDER, SlicedWindow
from cardledger.operators.overlap import find_top_overlaps
from cardledger.session import checkpoint_df
from cardledger.sources.datasets import load_dataset, load_history


def group_linked_clients(txns: DataFrame) -> DataFrame:
    """Group clients into connected components (households or rings) by shared cards.

    Each group is identified by its minimum client id. A card's users are linked to its owner rather
    than pairwise, and clients with no shared cards are excluded from the iteration.
    """
    client_cards = _get_client_card_pairs(txns)
    with_owners = null_safe_join(
        client_cards, _assign_card_owners(client_cards), ["card_id"], "left"
    )
    edges = with_owners.filter("is_shared").select("client_id", "owner").toDF("a", "b")
    components = connected_components(edges).toDF("client_id", "component")
    members = checkpoint_df(
        with_owners.groupBy("client_id")
        .agg(F.count_if(F.col("owner") == F.col("client_id")).alias("cards"))
        .join(components, "client_id", "left")
        .withColumn("component", F.coalesce("component", "client_id"))
    )
    groups = members.groupBy("component").agg(
        F.min("client_id").alias("group_id"),
        F.count("*").alias("group_size"),
        F.sum("cards").alias("group_cards"),
    )
    return null_safe_join(members, groups, ["component"]).drop("cards", "component")


def compute_fraud_distances(txns: DataFrame, labels: DataFrame) -> DataFrame:
    """Count the shared-card hops from each client to the nearest client with confirmed fraud."""
    frauds = resolve_labels(labels).filter("is_fraud")
    fraud_clients = (
        txns.join(frauds, "id", "left_semi").select("client_id").dropna().distinct()
    )
    client_cards = _get_client_card_pairs(txns)
    shared_cards = _assign_card_owners(client_cards).filter("is_shared")
    edges = null_safe_join(client_cards, shared_cards, ["card_id"], "left_semi")
    distances = find_nearest_sources(
        edges.toDF("node", "via"), fraud_clients.toDF("node")
    )
    return distances.select("node", "hops", "source").toDF(
        "client_id", "hops", "nearest_source"
    )


def _get_client_card_pairs(txns: DataFrame) -> DataFrame:
    """Return distinct (client_id, card_id) pairs; ``card_id`` may be null."""
    pairs = txns.filter(F.isnotnull("client_id")).select("client_id", "card_id")
    return checkpoint_df(pairs.distinct())


def _assign_card_owners(client_cards: DataFrame) -> DataFrame:
    """Assign each card's minimum client id as its ``owner`` and flag shared cards."""
    return (
        client_cards.dropna()
        .groupBy("card_id")
        .agg(F.min("client_id").alias("owner"), (F.count("*") > 1).alias("is_shared"))
    )


def compute_merchant_page_rank(
    txns: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute merchant PageRank over transitions between each client's consecutive transactions."""
    visits = txns.select(
        "id", "date", "client_id", F.col("merchant_id").alias("target")
    ).dropna()
    client_window = SlicedWindow(visits, ["client_id"], EVENT_ORDER)
    edges = (
        client_window.look_back(visits, latest={"source": F.col("target")})
        .filter("source != target")
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )
    merchants = visits.select("target").toDF("node")
    return page_rank(merchants, edges, iterations, damping).toDF("merchant_id", "score")


def find_similar_merchants(txns: DataFrame, n: int = 5) -> DataFrame:
    """Return each merchant's top ``n`` neighbours by number of shared clients."""
    visits = txns.select("client_id", "merchant_id").dropna().toDF("member", "item")
    return find_top_overlaps(visits, n).toDF(
        "merchant_id",
        "neighbour_rank",
        "other_merchant_id",
        "shared_clients",
        "overlap",
    )


def linked_client_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group clients connected by shared cards to identify households and rings."""
    return group_linked_clients(load_history(spark, data_dir))


def fraud_link_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shared-card hops from each client to the nearest fraud confirmed in ``fraud_labels``."""
    labels = load_dataset(spark, data_dir, "fraud_labels")
    return compute_fraud_distances(load_history(spark, data_dir), labels)


def merchant_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score merchants by PageRank over incoming client traffic from other merchants."""
    return compute_merchant_page_rank(load_history(spark, data_dir))


def merchant_shared_clients(
    spark: SparkSession, data_dir: str, n: int = 5
) -> DataFrame:
    """Find each merchant's nearest neighbours by number of shared clients."""
    return find_similar_merchants(load_history(spark, data_dir), n)
