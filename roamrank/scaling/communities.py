"""Modularity-based community detection using a parallel Louvain method.

Nodes move simultaneously to their best neighbouring community while modularity keeps improving.
Each community is then aggregated into a single node and the process repeats on the coarsened graph
(Blondel et al., 2008; Lu, Halappanavar and Kalyanaraman, 2015).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamrank.scaling.joins import lookup_join
from roamrank.storage.scratch import materialize

# A level ends when an iteration improves modularity by less than this.
MIN_MODULARITY_GAIN = 0.003
# Simultaneous moves can cancel out. If no progress has been made, move a smaller sample of nodes.
MOVE_SAMPLING_DIVISORS = (1, 2, 4)


@dataclass(frozen=True)
class _CommunityAssignment:
    """Each node's ``community`` and ``best`` move, with the modularity of the assignment."""

    nodes: DataFrame
    modularity: float
    n_movers: int


def detect_communities(edges: DataFrame, resolution: float = 1.0) -> DataFrame:
    """Assign each ``node`` to a ``community``, labelled by its smallest node id.

    ``edges`` has columns ``node, other, weight`` and must list every edge in both directions.
    """
    total_weight = edges.agg(F.sum("weight")).first()[0]
    members = edges.selectExpr("node AS member", "node").distinct()
    while (
        total_weight
        and (communities := _move_nodes(edges, total_weight, resolution)) is not None
    ):
        members = lookup_join(members, communities, ["node"]).selectExpr(
            "member", "community AS node"
        )
        for endpoint in ("node", "other"):
            edges = lookup_join(
                edges, communities.toDF(endpoint, "community"), [endpoint]
            )
            edges = edges.withColumn(endpoint, F.col("community")).drop("community")
        edges = materialize(
            edges.groupBy("node", "other").agg(F.sum("weight").alias("weight"))
        )
    members = materialize(members)
    labels = members.groupBy("node").agg(F.min("member").alias("community"))
    labelled_members = lookup_join(members, labels, ["node"])
    return materialize(labelled_members.selectExpr("member AS node", "community"))


def _move_nodes(
    edges: DataFrame, total_weight: float, resolution: float
) -> DataFrame | None:
    """Run one level and return ``node, community``, or ``None`` if modularity did not improve."""
    singletons = edges.groupBy("node").agg(F.sum("weight").alias("degree"))
    singletons = materialize(singletons.withColumn("community", F.col("node")))
    initial = current = _evaluate_assignment(
        edges, singletons, total_weight, resolution
    )
    divisors = iter(MOVE_SAMPLING_DIVISORS)
    divisor = next(divisors)
    while current.n_movers and divisor:
        is_sampled = (
            F.pmod(F.xxhash64("node", F.lit(current.n_movers)), F.lit(divisor)) == 0
        )
        next_community = F.when(is_sampled, F.col("best")).otherwise(F.col("community"))
        reassigned_nodes = current.nodes.select(
            "node", "degree", next_community.alias("community")
        )
        candidate = _evaluate_assignment(
            edges, reassigned_nodes, total_weight, resolution
        )
        gain = candidate.modularity - current.modularity
        if gain > 0:
            current = candidate
        if current is initial:
            divisor = next(divisors, None)
        elif gain < MIN_MODULARITY_GAIN:
            break
    return None if current is initial else current.nodes.select("node", "community")


def _evaluate_assignment(
    edges: DataFrame, nodes: DataFrame, total_weight: float, resolution: float
) -> _CommunityAssignment:
    """Compute modularity and each node's best move for a ``node, degree, community`` assignment."""
    volumes = nodes.groupBy("community").agg(F.sum("degree").alias("volume"))
    # Exclude self-loops from the node-to-community weight (``pull``), as they move with the node.
    community_weights = (
        lookup_join(
            edges, nodes.selectExpr("node AS other", "community AS option"), ["other"]
        )
        .selectExpr("node", "option", "if(node = other, 0, weight) AS pull", "weight")
        .union(nodes.selectExpr("node", "community", "0L", "0L"))
        .groupBy("node", "option")
        .agg(F.sum("pull").alias("pull"), F.sum("weight").alias("weight"))
    )
    candidates = lookup_join(community_weights, nodes, ["node"])
    candidates = lookup_join(candidates, volumes.toDF("option", "volume"), ["option"])

    is_current = F.col("option") == F.col("community")
    scaled_degree = resolution * F.col("degree") / total_weight
    volume_without_node = F.col("volume") - F.when(
        is_current, F.col("degree")
    ).otherwise(0)
    score = F.struct(
        F.col("pull") - scaled_degree * volume_without_node,
        is_current,
        "volume",
        "option",
    )
    # Two singletons that choose each other would swap forever, so only the lower-degree one moves.
    would_swap = F.expr(
        "own_volume = degree AND (top.volume, top.option) < (degree, community)"
    )
    scored_nodes = materialize(
        candidates.groupBy("node", "degree", "community")
        .agg(
            F.max(score).alias("top"),
            F.max(F.when(is_current, F.col("volume"))).alias("own_volume"),
            F.sum(
                F.when(is_current, F.col("weight") - scaled_degree * F.col("volume"))
            ).alias("surplus"),
        )
        .withColumn(
            "best",
            F.when(would_swap, F.col("community")).otherwise(F.col("top.option")),
        )
        .drop("top", "own_volume")
    )
    excess_weight, n_movers = scored_nodes.selectExpr(
        "sum(surplus)", "count_if(best != community)"
    ).first()
    return _CommunityAssignment(
        scored_nodes, round(excess_weight / total_weight, 12), n_movers
    )
