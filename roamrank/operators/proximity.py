"""Spatial join of points within a fixed distance of each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamrank.functions import geo
from roamrank.scaling.joins import tiled_join

# Larger cells mean less row replication but more candidate pairs to check. At this size a search
# sphere overlaps about five cells.
CELL_SIZE_IN_RADII = 3


def assign_grid_cells(
    left: DataFrame, right: DataFrame, radius: Column, *extra_cols: str
) -> tuple[DataFrame, DataFrame]:
    """Key both tables by grid cell ``x, y, z`` so that nearby ``at`` vectors share a join key.

    Each right row, as the struct ``b``, is assigned to one cell. Each left row, as ``a``, is
    replicated to every cell within ``radius`` of it.
    """
    cell_size = radius * CELL_SIZE_IN_RADII
    left_cells = left.withColumn("a", F.struct("*"))
    right_cell_cols = []
    for axis in geo.AXES:
        coord = F.col(f"at.{axis}")
        cell_range = F.sequence(
            F.floor((coord - radius) / cell_size), F.floor((coord + radius) / cell_size)
        )
        left_cells = left_cells.withColumn(axis, F.explode(cell_range))
        right_cell_cols.append(F.floor(coord / cell_size).alias(axis))
    right_cells = right.select(*extra_cols, F.struct("*").alias("b"), *right_cell_cols)
    return left_cells.select(*extra_cols, "a", *geo.AXES), right_cells


def radius_join(
    left: DataFrame, right: DataFrame, max_chord: float, *join_keys: str
) -> DataFrame:
    """Pair ``left`` rows ``a`` with ``right`` rows ``b`` whose ``at`` vectors are within ``max_chord``.

    Rows must also match on ``join_keys``. Skewed cells are joined in tiles. The result may include
    pairs that exceed the distance by up to ``CHORD_TOLERANCE``.
    """
    radius = F.lit(max_chord + geo.CHORD_TOLERANCE)
    candidate_pairs = tiled_join(
        *assign_grid_cells(left, right, radius, *join_keys), [*join_keys, *geo.AXES]
    )
    return candidate_pairs.where(geo.chord_distance("a.at", "b.at") <= radius).select(
        "a", "b"
    )
