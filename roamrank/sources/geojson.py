"""Conversion of zones between GeoJSON and DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roamrank.scaling.ordered import with_position

# Nesting order: polygon, ring, vertex, [lon, lat].
MULTIPOLYGON_TYPE = "array<array<array<array<double>>>>"


def read_feature_collection(
    spark: SparkSession, path: str, name_property: str = "zone"
) -> DataFrame:
    """Read FeatureCollection files as ``feature_no, zone_name, geometry_json``.

    Features are numbered from 1, by file name and then by their order in the file.
    """
    schema_ddl = (
        "features array<struct<properties: map<string, string>, geometry: string>>"
    )
    features_df = (
        spark.read.schema(schema_ddl)
        .json(path, multiLine=True, mode="FAILFAST")
        .select(
            "_metadata.file_path", F.posexplode("features").alias("index", "feature")
        )
    )
    return with_position(features_df, ["file_path", "index"]).select(
        (F.col("position") + 1).alias("feature_no"),
        F.col("feature.properties")[name_property].alias("zone_name"),
        F.col("feature.geometry").alias("geometry_json"),
    )


def parse_polygons(geometry_json: Column | str) -> Column:
    """Parse a Polygon or MultiPolygon into an array of polygons; other geometries become null."""
    geometry = F.from_json(geometry_json, "type string, coordinates string")
    polygons_json = F.when(
        geometry["type"] == "MultiPolygon", geometry["coordinates"]
    ).when(
        geometry["type"] == "Polygon",
        F.concat(F.lit("["), geometry["coordinates"], F.lit("]")),
    )
    return F.from_json(polygons_json, MULTIPOLYGON_TYPE)


def parse_zone_shapes(zones_df: DataFrame) -> DataFrame:
    """Return each feature's number, name, nested ``polygons`` and bounding box ``bbox``."""
    vertices = F.flatten(F.flatten("polygons"))
    lons = F.transform(vertices, lambda v: v[0])
    lats = F.transform(vertices, lambda v: v[1])
    bbox = F.struct(
        F.array_min(lons).alias("min_lon"),
        F.array_min(lats).alias("min_lat"),
        F.array_max(lons).alias("max_lon"),
        F.array_max(lats).alias("max_lat"),
    )
    polygons = parse_polygons("geometry_json").alias("polygons")
    return zones_df.select("feature_no", "zone_name", polygons).withColumn("bbox", bbox)


def _explode_with_position(
    df: DataFrame, array_column: str, item_column: str
) -> DataFrame:
    """Explode ``array_column`` into ``item_column`` and its 1-based index ``<item_column>_no``."""
    return (
        df.select(
            "*", F.posexplode(array_column).alias(f"{item_column}_no", item_column)
        )
        .withColumn(f"{item_column}_no", F.col(f"{item_column}_no") + 1)
        .drop(array_column)
    )


def explode_zone_rings(shapes_df: DataFrame) -> DataFrame:
    """Return one row per ring. Ring 1 of a polygon is its exterior and later rings are holes."""
    polygons_df = shapes_df.select("feature_no", "zone_name", "polygons")
    return _explode_with_position(
        _explode_with_position(polygons_df, "polygons", "polygon"), "polygon", "ring"
    )


def explode_zone_vertices(shapes_df: DataFrame) -> DataFrame:
    """Return one row per source vertex, including the closing vertex of each ring."""
    return (
        _explode_with_position(explode_zone_rings(shapes_df), "ring", "vertex")
        .withColumns({"lon": F.col("vertex")[0], "lat": F.col("vertex")[1]})
        .drop("vertex")
    )


def build_feature(polygons_column: str, **properties: str) -> Column:
    """Build a GeoJSON Feature struct. Keyword arguments map property names to source columns."""
    property_columns = [
        F.col(column).alias(name) for name, column in properties.items()
    ]
    geometry = F.struct(
        F.lit("MultiPolygon").alias("type"), F.col(polygons_column).alias("coordinates")
    )
    return F.struct(
        F.lit("Feature").alias("type"),
        F.struct(*property_columns).alias("properties"),
        geometry.alias("geometry"),
    )
