"""Graph algorithms on the trip network, with stations as nodes and trips as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamrank.operators.fleet import ROUTE_COLUMNS, route_counts
from roamrank.scaling.communities import detect_communities
from roamrank.scaling.fixed_point import solve_fixed_point
from roamrank.scaling.joins import lookup_join, repeated_lookup
from roamrank.storage.scratch import materialize

# Number of PageRank iterations between convergence checks.
MOVES_PER_STEP = 3


def compute_station_pagerank(
    trips: DataFrame, damping: float = 0.85, tolerance: float = 1e-7
) -> DataFrame:
    """Compute each station's PageRank ``score``, with edges weighted by trip count.

    With probability ``damping`` the random walk follows an outgoing trip. Otherwise, and always
    from a dangling node, it teleports to a random station. Both kinds of teleport are uniform, so
    they only scale the result: it is enough to add a constant to every rank in each iteration and
    normalise at the end.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, not {damping}")
    routes = materialize(route_counts(trips).toDF("station_id", "target", "n_trips"))
    stations = materialize(
        routes.selectExpr(
            "stack(2, station_id, n_trips, target, 0L) AS (station_id, n_starts)"
        )
        .groupBy("station_id")
        .agg(F.sum("n_starts").alias("n_starts"))
    )
    # Zero-weight self-loops keep stations with no incoming trips in the result.
    edges = materialize(
        lookup_join(routes, stations, ["station_id"])
        .selectExpr("station_id", "target", "n_trips / n_starts AS share")
        .union(stations.selectExpr("station_id", "station_id", "0.0D"))
    )
    with repeated_lookup(edges, ["station_id"], sized_like=stations) as join_edges:

        def update_ranks(ranks: DataFrame) -> DataFrame:
            for _ in range(MOVES_PER_STEP):
                contributions = join_edges(ranks).groupBy(
                    F.col("target").alias("station_id")
                )
                new_rank = 1 - damping + damping * F.expr("sum(share * value)")
                ranks = contributions.agg(new_rank.alias("value"))
            return ranks

        converged = solve_fixed_point(
            stations.selectExpr("station_id", "1.0D AS value"), update_ranks, tolerance
        )
    score = F.col("value") / converged.agg(F.sum("value")).scalar()
    return converged.select("station_id", score.alias("score"))


def detect_service_areas(trips: DataFrame, resolution: float = 1.0) -> DataFrame:
    """Cluster stations into communities with far more internal trips than expected by chance.

    ``community_id`` is the community's lowest station id. ``n_trips`` counts the station's
    departures and arrivals on trips between known stations, and ``inside_share`` is the fraction
    that stays within the community. A ``resolution`` above 1 gives smaller communities, and one
    below 1 gives larger ones.
    """
    routes = trips.groupBy(*ROUTE_COLUMNS).count().toDF("a", "b", "weight")
    edges = materialize(
        routes.selectExpr("stack(2, a, b, b, a) AS (node, other)", "weight")
        .where(F.col("node").isNotNull())
        .groupBy("node", "other")
        .agg(F.expr("sum(if(other IS NULL, 0, weight)) AS weight"))
    )
    # Exclude self-loops (round trips): they are always internal, so say nothing about boundaries.
    areas = detect_communities(edges.where("node != other"), resolution)
    node_areas = areas.toDF("node", "area")
    neighbour_areas = areas.toDF("other", "other_area")
    internal_weight = F.expr("sum(if(node = other OR area = other_area, weight, 0))")
    return (
        lookup_join(
            lookup_join(edges, node_areas, ["node"], "left"),
            neighbour_areas,
            ["other"],
            "left",
        )
        .groupBy(
            F.expr("node AS station_id"), F.expr("coalesce(area, node) AS community_id")
        )
        .agg(
            F.sum("weight").alias("n_trips"),
            F.try_divide(internal_weight, F.sum("weight")).alias("inside_share"),
        )
    )
