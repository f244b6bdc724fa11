"""Point-in-polygon spatial join that assigns points to zones.

Zones are first indexed into a grid of narrow latitude bands. Each cell lists its candidate
polygons in feature order, with only their edges in that band. A lookup is then one equi-join
on the cell key and a test against a few edges, regardless of the polygons' vertex counts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamrank.functions.polygons import polygons_containing, ring_edges
from roamrank.scaling.joins import lookup_join
from roamrank.sources.geojson import explode_zone_rings, parse_zone_shapes
from roamrank.storage.scratch import materialize

MIN_CELL_SIZE_DEGREES = 1e-7


def deduplicate_zones(zones_df: DataFrame) -> DataFrame:
    """Deduplicate zones by name, keeping the first feature number and the last geometry."""
    return zones_df.groupBy("zone_name").agg(
        F.min("feature_no").alias("feature_no"),
        F.max_by("geometry_json", "feature_no").alias("geometry_json"),
    )


@dataclass(frozen=True)
class ZoneGrid:
    """Spatial grid index for zone lookups. Build it once and reuse it across tables or batches."""

    cells: DataFrame
    cell_width: float
    band_height: float

    @classmethod
    def build(cls, zones_df: DataFrame) -> ZoneGrid:
        """Build the index from a DataFrame of ``feature_no, zone_name, geometry_json``."""
        rings_df = explode_zone_rings(parse_zone_shapes(zones_df))
        rings_df = materialize(
            rings_df.withColumn("edges", ring_edges("ring")).drop("ring")
        )
        cell_width, band_height = _choose_cell_size(rings_df)

        polygon_keys = ["band", "feature_no", "zone_name", "polygon_no"]
        is_exterior_ring = ~F.col("is_hole")
        band_polygons_df = (
            rings_df.withColumn("edge", F.explode("edges"))
            .withColumn(
                "band", F.explode(_cell_index_range("edge.y1", "edge.y2", band_height))
            )
            .repartition("band")
            .groupBy(*polygon_keys, "ring_no")
            .agg(
                F.collect_list("edge").alias("edges"),
                F.min(F.least("edge.x1", "edge.x2")).alias("west"),
                F.max(F.greatest("edge.x1", "edge.x2")).alias("east"),
            )
            .withColumn("is_hole", F.col("ring_no") > 1)
            .groupBy(*polygon_keys)
            .agg(
                F.collect_list(F.struct("is_hole", "edges")).alias("rings"),
                F.min(F.when(is_exterior_ring, F.col("west"))).alias("west"),
                F.max(F.when(is_exterior_ring, F.col("east"))).alias("east"),
            )
        )
        candidate = F.struct(
            "feature_no", "polygon_no", "zone_name", "west", "east", "rings"
        )
        cells_df = (
            band_polygons_df.withColumn(
                "column", F.explode(_cell_index_range("west", "east", cell_width))
            )
            .groupBy("band", "column")
            .agg(F.sort_array(F.collect_list(candidate)))
            .toDF("_band", "_column", "_polygons")
        )
        return cls(materialize(cells_df), cell_width, band_height)

    def locate(
        self, points_df: DataFrame, lat: str = "lat", lon: str = "lon"
    ) -> DataFrame:
        """Add the ``zone_name`` of the first feature that strictly contains each point, or null.

        Coordinates are treated as planar. Points on a boundary or in a hole are outside the zone.
        """
        cell_keys = {
            "_band": _cell_index(lat, self.band_height),
            "_column": _cell_index(lon, self.cell_width),
        }
        first_match = F.get(polygons_containing("_polygons", lon, lat), 0)
        candidates_df = lookup_join(
            points_df.withColumns(cell_keys), self.cells, [*cell_keys], "left"
        )
        return candidates_df.select(
            *points_df.columns, first_match["zone_name"].alias("zone_name")
        )


def _cell_index(coord_col: str, cell_size: float) -> Column:
    return F.floor(F.col(coord_col) / cell_size)


def _cell_index_range(start_col: str, end_col: str, cell_size: float) -> Column:
    return F.sequence(
        _cell_index(start_col, cell_size), _cell_index(end_col, cell_size)
    )


def _choose_cell_size(rings_df: DataFrame) -> tuple[float, float]:
    """Return the cell width (mean ring width) and band height (twice the mean edge height).

    The height is increased if needed so the estimated cell count does not exceed the edge count.
    """
    ring_width = F.array_max("edges.x1") - F.array_min("edges.x1")
    total_edge_height = F.aggregate(
        "edges", F.lit(0.0), lambda acc, edge: acc + edge["y2"] - edge["y1"]
    )
    n_edges = F.sum(F.size("edges"))
    mean_ring_width, mean_edge_height, area_per_edge = rings_df.agg(
        F.avg(ring_width),
        F.try_divide(F.sum(total_edge_height), n_edges),
        F.try_divide(F.sum(ring_width * total_edge_height / 2), n_edges),
    ).first()
    cell_width = max(mean_ring_width or 0, MIN_CELL_SIZE_DEGREES)
    band_height = max(2 * (mean_edge_height or 0), (area_per_edge or 0) / cell_width)
    return cell_width, max(band_height, MIN_CELL_SIZE_DEGREES)
