"""Planar point-in-polygon tests using ray casting with an eastward ray.

An edge is a struct of ``x1, y1, x2, y2`` with ``y1 <= y2``. Only edges that span the point's ``y``
affect the result, so callers may omit the others. Arguments are column names.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A point's position relative to a ring. Each ray crossing flips the sign, and lying on an edge
# sets it to zero.
INSIDE, ON_EDGE, OUTSIDE = -1, 0, 1


def ring_edges(ring: str) -> Column:
    """Return the edges of a ring of ``[x, y]`` vertices, each with its lower endpoint first."""
    return F.expr(
        f"""
        zip_with({ring}, array_append(slice({ring}, 2, size({ring})), get({ring}, 0)), (a, b) ->
            if(a[1] <= b[1], struct(a[0] AS x1, a[1] AS y1, b[0] AS x2, b[1] AS y2),
                             struct(b[0] AS x1, b[1] AS y1, a[0] AS x2, a[1] AS y2)))"""
    )


def polygons_containing(polygons: str, x: str, y: str) -> Column:
    """Return the polygons that strictly contain the point, excluding holes and boundaries.

    A polygon is a struct with ``west`` and ``east`` bounds and ``rings``. The rings are structs
    of ``is_hole`` and ``edges`` and must include the exterior ring.
    """
    cross_product = f"(e.x2 - e.x1) * ({y} - e.y1) - (e.y2 - e.y1) * ({x} - e.x1)"
    ring_position = f"""
        aggregate(ring.edges, {OUTSIDE}, (state, e) -> CASE
            WHEN {y} < e.y1 OR {y} > e.y2 THEN state
            WHEN {cross_product} > 0 AND {y} < e.y2 THEN -state
            WHEN {cross_product} = 0 AND {x} >= least(e.x1, e.x2) AND {x} <= greatest(e.x1, e.x2)
                THEN {ON_EDGE}
            ELSE state END)"""
    return F.expr(f"""
        filter({polygons}, p -> {x} >= p.west AND {x} <= p.east AND forall(p.rings, ring ->
            {ring_position} = if(ring.is_hole, {OUTSIDE}, {INSIDE})))""")
