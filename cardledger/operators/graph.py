"""Graph algorithms implemented as iterative joins and aggregations.

Iterations are saved to shared storage to truncate lineage and recover cheaply from executor loss.
Edges of high-degree nodes are never collected: they are aggregated or joined by ``null_safe_join``.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.operators.keyed import broadcast_if_small, can_broadcast, null_safe_join
from cardledger.session import (
    cached,
    checkpoint_and_observe,
    checkpoint_df,
    materialize_and_count,
    estimate_task_count,
)

MAX_UNION_WIDTH = 32
CHECKPOINT_INTERVAL = 4
# BFS prunes visited nodes' links once the newly visited count reaches this share of the link count.
USED_UP_SHARE = 0.2


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with a member id of its ``component``.

    Each iteration contracts the graph by merging every node into its minimum-hash neighbour.
    Reseeding the hash each time keeps the iteration count logarithmic even on long chains
    (Boegeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    mappings = []
    edges, edge_count = checkpoint_and_observe(_deduplicate_edges(edges))
    while edge_count:
        mapping = broadcast_if_small(
            _find_min_hash_neighbours(edges, seed=len(mappings)), 2 * edge_count
        )
        mappings.append(mapping)
        for endpoint in ("a", "b"):
            edges = null_safe_join(edges, mapping.toDF(endpoint, "merged"), [endpoint])
            edges = edges.withColumn(endpoint, F.col("merged")).drop("merged")
        edges, edge_count = checkpoint_and_observe(_deduplicate_edges(edges))

    components = edges.toDF("node", "component")
    for mapping in reversed(mappings):
        final_labels = components.toDF("component", "final")
        components = null_safe_join(
            mapping, final_labels, ["component"], "left"
        ).select("node", F.coalesce("final", "component").alias("component"))
    return components


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return canonical_edges.filter(F.col("a") != F.col("b")).distinct()


def _find_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the minimum hash among itself and its neighbours."""
    hashed_endpoints = [
        F.struct(F.xxhash64(endpoint, F.lit(seed)), F.col(endpoint).alias("name"))
        for endpoint in ("a", "b")
    ]
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"),
            F.least(*hashed_endpoints).alias("least"),
        )
        .groupBy("node")
        .agg(F.min("least")["name"].alias("component"))
    )


def find_nearest_sources(links: DataFrame, sources: DataFrame) -> DataFrame:
    """Run a multi-source BFS, returning each reached ``node`` with its ``hops`` and ``source``.

    Two nodes are one hop apart if they share a ``via`` in ``links (node, via)``. The search
    traverses the ``via`` to avoid generating node pairs. Ties resolve to the smallest source.

    Layers are materialized as Parquet because a checkpoint would retain the optimiser's inferred
    constraints, which compound with each hop.
    """
    links, link_count = materialize_and_count(links, "links")
    frontier, frontier_size = materialize_and_count(
        sources.select("node", F.col("node").alias("source")), "layer"
    )
    prev_frontier = frontier
    layers = [frontier.withColumn("hops", F.lit(0))]
    hops = 0
    visited_since_prune = 0
    min_source = F.min("source").alias("source")
    is_unvisited = F.bool_and(F.isnotnull("source")).alias("unseen")
    while frontier_size:
        hops = hops + 1
        visited_since_prune = visited_since_prune + frontier_size
        frontier_links = null_safe_join(
            links, broadcast_if_small(frontier, frontier_size), ["node"]
        )
        via_sources = broadcast_if_small(
            frontier_links.groupBy("via").agg(min_source), link_count
        )
        # A neighbour of the frontier can only be in the previous, current or next layer.
        recently_visited = frontier.union(prev_frontier).select("node")
        next_frontier = (
            null_safe_join(links, via_sources, ["via"])
            .unionByName(recently_visited, allowMissingColumns=True)
            .groupBy("node")
            .agg(min_source, is_unvisited)
            .filter("unseen")
            .drop("unseen")
        )
        prev_frontier, (frontier, frontier_size) = frontier, materialize_and_count(
            next_frontier, "layer"
        )
        if frontier_size and (
            visited_since_prune >= USED_UP_SHARE * link_count
            or len(layers) == MAX_UNION_WIDTH
        ):
            visited, visited_count = materialize_and_count(
                _union(layers).hint("rebalance"), "layers"
            )
            remaining_links = null_safe_join(
                links, broadcast_if_small(visited, visited_count), ["node"], "anti"
            )
            (links, link_count), layers, visited_since_prune = (
                materialize_and_count(remaining_links, "links"),
                [visited],
                0,
            )
        layers.append(frontier.withColumn("hops", F.lit(hops)))
    return _union(layers)


def _union(dfs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, dfs)


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute a weighted PageRank ``score`` per ``node`` from ``(source, target, weight)`` edges.

    A score is the inflow along edges plus a uniform base, made up of the teleport term and the
    redistributed rank of dangling nodes. The base is modelled as the flow into a virtual node with
    a null id, so each iteration is a single join and sum.
    """
    spark = edges.sparkSession
    edges = checkpoint_df(edges)
    weights = edges.unionByName(nodes.toDF("source"), allowMissingColumns=True)
    out_weights, node_count = checkpoint_and_observe(
        weights.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    )
    uniform_prob = 1 / max(node_count, 1)
    transitions, transition_count = checkpoint_and_observe(
        _build_transition_weights(edges, out_weights, damping, uniform_prob)
    )
    if can_broadcast(spark, node_count):
        # Flows are broadcast, so partitioning by target lets each iteration sum without a shuffle.
        transitions = transitions.repartition(
            estimate_task_count(spark, transition_count), "target"
        )

    flows = transitions.filter("source IS NULL AND target IS NULL")
    flows = flows.select("source", F.lit(uniform_prob).alias("flow"))
    inflow = F.sum(F.col("flow") * F.col("portion"))
    with cached(transitions):
        for remaining in reversed(range(iterations)):
            contributions = null_safe_join(
                transitions, broadcast_if_small(flows, node_count), ["source"]
            )
            flows = contributions.groupBy("target").agg(inflow).toDF("source", "flow")
            if remaining % CHECKPOINT_INTERVAL == 0:
                flows = checkpoint_df(flows)
    (base_score,) = flows.filter(F.isnull("source")).agg(F.sum("flow")).first()
    score = F.coalesce("flow", F.lit(0.0)) + F.lit(base_score)
    return (
        out_weights.join(flows, "source", "left")
        .select("source", score)
        .toDF("node", "score")
    )


def _build_transition_weights(
    edges: DataFrame, out_weights: DataFrame, damping: float, uniform_prob: float
) -> DataFrame:
    """Compute the ``portion`` of flow passed from each ``source`` to ``target`` per iteration."""
    edge_transitions = null_safe_join(edges, out_weights, ["source"]).select(
        "source",
        "target",
        (damping * F.col("weight") / F.col("outgoing")).alias("portion"),
    )
    teleport_prob = F.when(F.isnull("outgoing"), 1.0).otherwise(1 - damping)
    to_base = out_weights.select(
        "source", (teleport_prob * uniform_prob).alias("portion")
    )
    transitions = edge_transitions.unionByName(to_base, allowMissingColumns=True)
    # The base is part of every node's score, so it propagates through every transition.
    from_base = transitions.groupBy("target").agg(F.sum("portion").alias("portion"))
    return transitions.unionByName(from_base, allowMissingColumns=True)
