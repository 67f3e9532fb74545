"""Graph algorithms over an edge table with the columns ``src`` and ``dst``.

Every step is a join followed by an aggregation, so messages to a high-degree node are combined
map-side before the shuffle. Loops truncate lineage by checkpointing to shared storage.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.joins import union_all
from skyledger.storage.scratch import (
    checkpoint,
    checkpoint_with_size,
    materialize_to_parquet,
)

_STEPS_PER_CHECKPOINT = 5


def node_weights(edges: DataFrame) -> DataFrame:
    """Return the total ``inbound`` and ``outbound`` weight of each ``node`` in the edge table."""
    endpoints = edges.selectExpr(
        "stack(2, src, 0 * weight, weight, dst, weight, 0 * weight) AS (node, inbound, outbound)"
    )
    return endpoints.groupBy("node").agg(
        *(F.sum(name).alias(name) for name in ("inbound", "outbound"))
    )


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return ``node_weights`` with each node's weighted PageRank ``score``.

    Initial scores are uniform. Dangling nodes (those without outgoing edges) distribute their
    score across all nodes, so scores sum to 1.
    """
    edges = checkpoint(edges)
    sized_nodes = checkpoint_with_size(node_weights(edges))
    nodes = sized_nodes.rows
    uniform_prob = 1 / max(sized_nodes.count, 1)
    transitions = materialize_to_parquet(
        _build_transitions(edges, nodes, damping, uniform_prob)
    )
    scores = (
        transitions.filter(F.col("src").isNull())
        .select("dst", "share")
        .toDF("node", "score")
    )
    for iteration in range(1, iterations + 1):
        contributions = scores.join(transitions, F.expr("node <=> src"))
        scores = (
            contributions.groupBy("dst")
            .agg(F.expr("sum(score * share)"))
            .toDF("node", "score")
        )
        if iteration % _STEPS_PER_CHECKPOINT == 0:
            scores = checkpoint(scores)
    return nodes.join(scores, "node")


def _build_transitions(
    edges: DataFrame, nodes: DataFrame, damping: float, uniform_prob: float
) -> DataFrame:
    """Build PageRank transitions as edges that each carry a fixed ``share`` of the source score.

    A virtual null node holds the teleport mass to distribute uniformly in the next iteration,
    which avoids a global sum per iteration. Every contribution to a node also adds to that mass:
    in full for a dangling node, and scaled by ``1 - damping`` otherwise.
    """
    outbound = nodes.select("node", "outbound")
    edge_transitions = edges.join(outbound.toDF("src", "outbound"), "src").select(
        "src", "dst", (F.col("weight") / F.col("outbound") * damping).alias("share")
    )
    from_teleport = nodes.select(
        F.col("node").alias("dst"), F.lit(uniform_prob).alias("share")
    )
    to_nodes = union_all([edge_transitions, from_teleport])
    teleport_prob = F.when(F.col("outbound") == 0, 1.0).otherwise(1 - damping)
    to_teleport = (
        to_nodes.join(outbound.toDF("dst", "outbound"), "dst")
        .groupBy("src")
        .agg(F.sum(F.col("share") * teleport_prob).alias("share"))
    )
    return union_all([to_nodes, to_teleport])


def shortest_hops_to(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Return each ``node`` that can reach a target, with its minimum ``hops`` and ``next_node``.

    Runs a breadth-first search over reversed edges until the frontier is empty. Ties are broken
    by the smallest ``next_node``.
    """
    frontier = checkpoint(
        targets.select(
            "node",
            F.lit(0).alias("hops"),
            F.when(F.lit(False), F.col("node")).alias("next_node"),
        )
    )
    visited, hops = frontier, 0
    while not frontier.isEmpty():
        hops += 1
        incoming_edges = edges.join(
            frontier.select(F.col("node").alias("dst")), "dst", "left_semi"
        )
        candidates = incoming_edges.select("src", F.lit(hops), "dst").toDF(
            *visited.columns
        )
        shortest = F.min(F.struct("hops", "next_node")).alias("best")
        visited = checkpoint(
            visited.unionByName(candidates)
            .groupBy("node")
            .agg(shortest)
            .select("node", "best.*")
        )
        frontier = visited.filter(F.col("hops") == hops)
    return visited


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each connected ``node`` with the smallest node in its ``component``.

    That smallest node has no row of its own.

    Edges are undirected. This alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014), which never increase the edge count
    and collapse a chain in a logarithmic number of iterations.
    """
    canonical_edges = materialize_to_parquet(
        edges.filter(F.col("src") != F.col("dst"))
        .select(
            F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low")
        )
        .distinct()
    )
    while not _is_star_forest(canonical_edges):
        canonical_edges = materialize_to_parquet(
            _small_star(_large_star(canonical_edges))
        )
    return canonical_edges.toDF("node", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "least")
    joined = edges.join(min_neighbours, "low", "left")
    return joined.select("high", F.coalesce("least", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    other_endpoint = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        edges.join(min_neighbours, "high")
        .select(other_endpoint, "least")
        .toDF("high", "low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a star centre or a leaf with one edge to its centre."""
    endpoints = edges.selectExpr("stack(2, high, 1, 0, low, 0, 1) AS (node, down, up)")
    role_counts = endpoints.groupBy("node").agg(
        (F.sum("down") + F.max("up")).alias("roles")
    )
    return role_counts.filter(F.col("roles") > 1).isEmpty()
