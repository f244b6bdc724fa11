"""Points and distances on a spherical Earth.

Reported distances use the haversine formula. Spatial searches use unit vectors instead: chord
length increases monotonically with great-circle distance and has no discontinuity at the poles or
the antimeridian. Arguments are names of columns or struct fields.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")
# About two millimetres. Search bounds are widened by this tolerance to include every point that
# ties once distances are rounded to the millimetre.
CHORD_TOLERANCE = 3e-10
MAX_CHORD_LENGTH = 2.0


def is_valid_point(lat: str = "lat", lon: str = "lon") -> Column:
    """Check that lat is in [-90, 90] and lon is in [-180, 180]. Never true if either is null."""
    return F.expr(f"{lat} BETWEEN -90 AND 90 AND {lon} BETWEEN -180 AND 180")


def distance_km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Return the great-circle distance between points in degrees, or null if either is invalid."""
    haversine = f"""
        pow(sin(radians({lat_b} - {lat_a}) / 2), 2)
        + cos(radians({lat_a})) * cos(radians({lat_b}))
          * pow(sin(radians({lon_b} - {lon_a}) / 2), 2)"""
    # Floating-point error can push the haversine of antipodal points just above 1.
    distance = F.expr(f"2 * asin(sqrt(least({haversine}, 1))) * {EARTH_RADIUS_KM}D")
    return F.when(is_valid_point(lat_a, lon_a) & is_valid_point(lat_b, lon_b), distance)


def unit_vector(lat: str = "lat", lon: str = "lon") -> Column:
    """Convert a point to a struct of ``x``, ``y`` and ``z`` on the unit sphere."""
    phi, lam = f"radians({lat})", f"radians({lon})"
    x = f"cos({phi}) * cos({lam})"
    y = f"cos({phi}) * sin({lam})"
    z = f"sin({phi})"
    return F.expr(f"struct({x} AS x, {y} AS y, {z} AS z)")


def vector_from_template(template: str) -> Column:
    """Build an ``x, y, z`` struct from a SQL template with ``#`` as the axis placeholder."""
    return F.expr(
        "struct(" + ", ".join(f"{template.replace('#', a)} AS {a}" for a in AXES) + ")"
    )


def _squared_norm_sql(template: str) -> str:
    return " + ".join(f"pow({template.replace('#', axis)}, 2)" for axis in AXES)


def km_to_chord(km: float) -> float:
    """Convert a great-circle distance to a chord length on the unit sphere."""
    return 2 * math.sin(min(km / EARTH_RADIUS_KM, math.pi) / 2)


def chord_distance(a: str, b: str) -> Column:
    """Return the Euclidean distance between two vectors."""
    return F.expr(f"sqrt({_squared_norm_sql(f'{a}.# - {b}.#')})")


def bounding_box_aggs(point: str) -> list[Column]:
    """Return aggregates for the ``low`` and ``high`` corners of a group's bounding box."""
    return [
        vector_from_template(f"min({point}.#)").alias("low"),
        vector_from_template(f"max({point}.#)").alias("high"),
    ]


def chord_lower_bound(point: str, low: str, high: str) -> Column:
    """Return a lower bound on the distance from ``point`` to any vector in a bounding box."""
    axis_gap = f"greatest({low}.# - {point}.#, {point}.# - {high}.#, 0)"
    return F.expr(f"sqrt({_squared_norm_sql(axis_gap)})")


def chord_upper_bound(low_a: str, high_a: str, low_b: str, high_b: str) -> Column:
    """Return an upper bound on the distance between two unit vectors, one from each bounding box.

    The distance between the farthest corners is a loose bound for nearly antipodal boxes. For
    those, the identity ``|a - b|^2 = 4 - |a + b|^2`` gives a tight bound, with a small tolerance
    for floating-point error.
    """
    max_diff_sq = _squared_norm_sql(
        f"greatest({high_a}.# - {low_b}.#, {high_b}.# - {low_a}.#)"
    )
    min_sum_sq = _squared_norm_sql(
        f"greatest({low_a}.# + {low_b}.#, -{high_a}.# - {high_b}.#, 0)"
    )
    return F.expr(f"sqrt(least({max_diff_sq}, 4 + 1e-14 - ({min_sum_sq})))")


def z_order(lat: str = "lat", lon: str = "lon") -> Column:
    """Return a Z-order sort key that mostly preserves spatial locality, down to about 2 cm."""

    def spread_bits_sql(degrees: str) -> str:
        # Parsing binary digits as base 4 inserts a zero between adjacent bits for interleaving.
        return f"bigint(conv(bin(floor(({degrees} + 180) / 360 * {2**31 - 1})), 4, 10))"

    return F.expr(f"{spread_bits_sql(lat)} * 2 + {spread_bits_sql(lon)}")
