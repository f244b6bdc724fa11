"""Data exports for the zone traffic choropleth and the trip start heatmap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamrank.functions.times import TIMES_OF_DAY
from roamrank.operators import stations, zone_traffic
from roamrank.sources.sinks import export_json
from roamrank.storage import versions
from roamrank.storage.scratch import materialize

FRAME_POINT_SCHEMA = "station_id bigint, point array<double>, time_of_day string"


def write_choropleth_layer(
    totals_df: DataFrame, zones_df: DataFrame, output: str
) -> DataFrame:
    """Publish zones with their trip totals as newline-delimited GeoJSON and return the features."""
    layer_df = materialize(zone_traffic.build_choropleth_layer(totals_df, zones_df))
    export_json(layer_df.select("feature.*"), output)
    return layer_df.withColumn("feature_json", F.to_json("feature")).drop("feature")


def write_heatmap_frames(trips_df: DataFrame, output: str) -> DataFrame:
    """Publish one heatmap frame per time of day, then read back and return all points.

    Each frame is a JSON Lines partition. A record holds a station ID and one
    ``[lat, lon, mean_starts]`` point.
    """
    frame_index = F.array_position(F.lit(list(TIMES_OF_DAY)), F.col("time_of_day")) - 1
    points_df = stations.build_heatmap_points(trips_df).select(
        frame_index.alias("frame_index"),
        "station_id",
        F.array("lat", "lon", "mean_starts").alias("point"),
        "time_of_day",
    )
    export_json(points_df, output, folder_per="time_of_day")
    return read_heatmap_points(trips_df.sparkSession, output)


def read_heatmap_points(spark: SparkSession, path: str) -> DataFrame:
    """Read the published heatmap frames as one row per point."""
    df = spark.read.schema(FRAME_POINT_SCHEMA).json(
        versions.require_version(spark, path).folder
    )
    return df.selectExpr(
        "time_of_day",
        "station_id",
        "point[0] AS lat",
        "point[1] AS lon",
        "point[2] AS mean_starts",
    )
