"""A packed R-tree for exact nearest and farthest searches on the sphere, queried with joins.

Each group's points are sorted along a Z-order curve and packed into leaf nodes of ``FANOUT``.
Nodes are packed the same way up to a single root, and each node stores its bounding box. A search
descends the tree with one equi-join per level, pruning nodes that cannot contain a match.
Nodes are split by count rather than by area, so dense regions cause no hot keys and empty regions
cost nothing. The tree height is logarithmic in the size of the largest group.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roamrank.functions import geo
from roamrank.operators.proximity import assign_grid_cells
from roamrank.scaling.joins import is_broadcastable, lookup_join, repartition_for_fanout
from roamrank.scaling.ordered import with_position
from roamrank.scaling.ranking import top_k
from roamrank.storage.scratch import materialize

COORDINATE_KEYS = ("group", "lat", "lon")
FANOUT = 32
# Points per window partition when comparing consecutive points on the curve.
STRETCH = 65_536


@dataclass(frozen=True)
class PointIndex:
    """Spatial index of points with a non-null ``group``, an ``id`` and valid ``lat`` and ``lon``.

    Searches are scoped to a group. They return candidates: a superset of the true matches,
    including ties at millimetre precision. The caller computes their distances and ranks them.
    """

    points: DataFrame
    nodes: DataFrame
    height: int

    @classmethod
    def build(cls, points: DataFrame, per_coordinate: int) -> PointIndex:
        """Index the ``per_coordinate`` lowest ids at each coordinate.

        Ties are broken by lowest id, so the other points can never appear in a result of that size.
        """
        capped_points = top_k(
            points, ["id"], per_coordinate, per=["group", "lat", "lon"]
        )
        with_z_order = capped_points.select(
            "group",
            "id",
            "lat",
            "lon",
            geo.unit_vector().alias("at"),
            geo.z_order().alias("curve"),
        )
        ordered = materialize(
            with_position(
                with_z_order, ["curve", "lat", "lon", "id"], per=["group"]
            ).drop("curve")
        )
        max_position = ordered.agg(F.max("position")).first()[0] or 0
        height = 1
        while FANOUT ** (height + 1) <= max_position:
            height += 1
        ancestors = [
            F.struct(
                F.lit(level).alias("level"),
                _ancestor_node_id("position", level).alias("node"),
            )
            for level in range(1, height + 1)
        ]
        anchor = geo.vector_from_template("min_by(at.#, position)")
        nodes = (
            ordered.select("group", "position", "at", F.inline(F.array(*ancestors)))
            .groupBy("group", "level", "node")
            .agg(
                F.count("*").alias("size"),
                anchor.alias("anchor"),
                *geo.bounding_box_aggs("at"),
            )
        )
        return cls(ordered, materialize(nodes), height)

    def neighbours_of_own_points(self, k: int) -> DataFrame:
        """Return k-NN candidates for each indexed coordinate, including the points located there.

        The distance to the ``k``-th closest point in the same leaf gives a tight initial radius.
        """
        leaf_points = self._level(0)
        siblings = leaf_points.selectExpr("group", "parent", "child.at AS mate")
        kth_distance = F.get(
            F.sort_array(F.collect_list(geo.chord_distance("child.at", "mate"))), k - 1
        )
        queries = (
            repartition_for_fanout(leaf_points, "group", "parent")
            .join(siblings, ["group", "parent"])
            .groupBy("group", "parent", "child.id", "child.lat", "child.lon")
            .agg(F.coalesce(kth_distance, F.lit(geo.MAX_CHORD_LENGTH)).alias("reach"))
            .groupBy(*COORDINATE_KEYS)
            .agg(F.min("reach").alias("reach"))
        )
        return self._search(queries, k)

    def neighbours_of(self, coordinates: DataFrame, k: int) -> DataFrame:
        """Return k-NN candidates for each coordinate, in the struct column ``match``."""
        queries = coordinates.select(
            *COORDINATE_KEYS, F.lit(geo.MAX_CHORD_LENGTH).alias("reach")
        )
        return self._search(queries, k)

    def close_pairs(self, k: int) -> DataFrame:
        """Return candidates ``a`` and ``b`` for the ``k`` closest pairs in each group.

        The ``k``-th smallest gap between consecutive points on the curve is an upper bound on their
        distance. A grid with that cell size needs no tiling, since a dense cell would imply
        smaller gaps.
        """
        curve_window = Window.partitionBy(
            "group", F.expr(f"position div {STRETCH}")
        ).orderBy("position")
        gaps = self.points.withColumn("next", F.lead("at").over(curve_window)).select(
            "group",
            F.coalesce(
                geo.chord_distance("at", "next"), F.lit(geo.MAX_CHORD_LENGTH)
            ).alias("step"),
        )
        smallest_gaps = top_k(gaps, ["step"], k, per=["group"]).groupBy("group")
        radii = materialize(
            smallest_gaps.agg((F.max("step") + geo.CHORD_TOLERANCE).alias("reach"))
        )
        points = lookup_join(self.points, radii, ["group"])
        left_cells, right_cells = assign_grid_cells(
            points, points, F.col("reach"), "group"
        )
        return left_cells.join(right_cells, ["group", *geo.AXES]).where("a.id < b.id")

    def far_pairs(self, k: int) -> DataFrame:
        """Return candidates ``a`` and ``b`` for the ``k`` farthest pairs in each group.

        Uses branch and bound. Node anchors are actual points, so at each level the ``k``-th largest
        anchor distance is a lower bound. Node pairs whose upper bound falls below it are pruned.
        """
        pairs = self.points.where(F.col("position") == 0).select(
            "group",
            F.col("position").alias("node_a"),
            F.col("position").alias("node_b"),
        )
        pairs = pairs.withColumn("floor", F.lit(0.0))
        is_candidate = F.col("widest") + geo.CHORD_TOLERANCE >= F.col("floor")
        for level in range(self.height, 0, -1):
            node_pairs = materialize(
                _expand_child_pairs(pairs, self._level(level))
                .select(
                    "group",
                    "floor",
                    F.col("a.node").alias("node_a"),
                    F.col("b.node").alias("node_b"),
                    geo.chord_distance("a.anchor", "b.anchor").alias("proven"),
                    geo.chord_upper_bound("a.low", "a.high", "b.low", "b.high").alias(
                        "widest"
                    ),
                )
                .where(is_candidate)
            )
            lower_bounds = _get_kth_per_group(
                node_pairs.select("group", "proven"), F.desc("proven"), k
            )
            pairs = (
                lookup_join(node_pairs.drop("proven"), lower_bounds, ["group"], "left")
                .withColumn("floor", F.greatest("floor", "proven"))
                .where(is_candidate)
            )
        return (
            _expand_child_pairs(pairs, self._level(0))
            .withColumn("widest", geo.chord_distance("a.at", "b.at"))
            .where(is_candidate & (F.col("a.node") < F.col("b.node")))
            .select("group", "a", "b")
        )

    def _search(self, queries: DataFrame, k: int) -> DataFrame:
        """Match each distinct coordinate to the points within its search radius, ``reach``.

        The radius is a chord length, tightened at each level to a bound that is guaranteed to
        contain ``k`` points.
        """
        within_radius = F.col("gap") <= F.col("reach") + geo.CHORD_TOLERANCE
        new_radius = F.least(
            "reach",
            F.min(_knn_distance_upper_bound(k)).over(
                Window.partitionBy(*COORDINATE_KEYS)
            ),
        )
        frontier = repartition_for_fanout(queries, *COORDINATE_KEYS).withColumns(
            {"at": geo.unit_vector(), "parent": F.lit(0)}
        )
        for level in range(self.height, 0, -1):
            frontier = (
                self._open(frontier, level)
                .withColumn(
                    "gap", geo.chord_lower_bound("at", "child.low", "child.high")
                )
                .where(within_radius)
                .withColumns({"reach": new_radius, "parent": F.col("child.node")})
                .where(within_radius)
                .drop("child", "gap")
            )
        return (
            self._open(frontier, 0)
            .withColumn("gap", geo.chord_distance("at", "child.at"))
            .where(within_radius)
            .select(*COORDINATE_KEYS, F.col("child").alias("match"))
        )

    def _open(self, frontier: DataFrame, level: int) -> DataFrame:
        """Join each row to the children of its ``parent``."""
        children = self._level(level)
        if is_broadcastable(children):
            return frontier.join(F.broadcast(children), ["group", "parent"])
        # Skew detection also scans the frontier; materialize it to avoid recomputing upper levels.
        return lookup_join(materialize(frontier), children, ["group", "parent"])

    def _level(self, level: int) -> DataFrame:
        """Return the nodes at ``level``, or the points at level 0, as ``group, parent, child``."""
        if level:
            df = self.nodes.where(F.col("level") == level).drop("level")
        else:
            df = self.points.withColumnRenamed("position", "node")
        child = F.struct(*[name for name in df.columns if name != "group"])
        return df.select(
            "group", _ancestor_node_id("node", 1).alias("parent"), child.alias("child")
        )


def _ancestor_node_id(position: str, levels_up: int) -> Column:
    return F.expr(f"{position} div {FANOUT**levels_up}")


def _knn_distance_upper_bound(k: int) -> Column:
    """Return a chord radius around the query that contains ``k`` points of the node ``child``.

    The result is null if the node has fewer than ``k`` points.
    """
    if k == 1:
        return geo.chord_distance("at", "child.anchor")
    max_distance = geo.chord_upper_bound("at", "at", "child.low", "child.high")
    return F.when(F.col("child.size") >= k, max_distance)


def _get_kth_per_group(df: DataFrame, order: Column, k: int) -> DataFrame:
    """Return the ``k``-th row of each group, omitting groups with fewer than ``k`` rows."""
    return (
        top_k(df, [order], k, per=["group"])
        .where(F.col("rank_no") == k)
        .drop("rank_no")
    )


def _expand_child_pairs(pairs: DataFrame, children: DataFrame) -> DataFrame:
    """Expand each node pair into at most ``FANOUT**2`` unordered child pairs ``a``, ``b``."""
    join = partial(lookup_join, skewed_as=pairs)
    if is_broadcastable(children):
        join = DataFrame.join
        children = F.broadcast(children)
    for side in ("a", "b"):
        side_children = children.withColumnsRenamed(
            {"parent": f"node_{side}", "child": side}
        )
        pairs = join(pairs, side_children, ["group", f"node_{side}"])
    return pairs.where(F.col("a.node") <= F.col("b.node"))
