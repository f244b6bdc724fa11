"""Trip aggregations by city zone.

The point-in-polygon test runs once per distinct station location rather than once per trip. A trip
side without a station id has no zone, even if it has coordinates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roamrank.functions import times
from roamrank.operators import trips as trip_ops
from roamrank.operators.stations import count_trips_by_location
from roamrank.operators.zones import ZoneGrid
from roamrank.scaling.joins import lookup_join
from roamrank.scaling.ranking import top_k
from roamrank.sources.geojson import build_feature, parse_zone_shapes
from roamrank.storage.scratch import materialize

# Standard deviations under a millimetre are floating-point noise and are reported as 0.
DISTANCE_TOLERANCE_M = 0.001


def _zone_if_station_known(zone_col: str, prefix: str = "") -> Column:
    return F.when(F.col(f"{prefix}station_id").isNotNull(), F.col(zone_col)).alias(
        zone_col
    )


def _build_zone_lookup(trips: DataFrame, grid: ZoneGrid) -> DataFrame:
    """Build a ``lat, lon, zone_name`` lookup table for the distinct station locations."""
    station_sides = trip_ops.explode_trip_sides(trips).where(
        F.col("station_id").isNotNull()
    )
    return materialize(grid.locate(station_sides.select("lat", "lon").distinct()))


def _with_zone(
    df: DataFrame,
    zone_lookup: DataFrame,
    zone_col: str,
    prefix: str = "",
    skewed_as: DataFrame | None = None,
) -> DataFrame:
    join_keys = [f"{prefix}lat", f"{prefix}lon"]
    joined = lookup_join(
        df,
        zone_lookup.toDF(*join_keys, zone_col),
        join_keys,
        "left",
        skewed_as=skewed_as,
    )
    return joined.withColumn(zone_col, _zone_if_station_known(zone_col, prefix))


def assign_zones_to_sides(
    trips: DataFrame, grid: ZoneGrid, *extra_cols: Column | str
) -> DataFrame:
    """Explode trips into start and end rows and add ``zone_name`` to each."""
    return _with_zone(
        trip_ops.explode_trip_sides(trips, *extra_cols),
        _build_zone_lookup(trips, grid),
        "zone_name",
    )


def count_trips_by_station_zone(trips: DataFrame, grid: ZoneGrid) -> DataFrame:
    """Count starts and ends per station location and add the containing zone."""
    # Hot-cell detection also reads the counts, so materialize them to avoid rescanning the trips.
    return grid.locate(materialize(count_trips_by_location(trips))).select(
        "side",
        "station_id",
        "lat",
        "lon",
        _zone_if_station_known("zone_name"),
        "n_trips",
    )


def count_trips_by_zone(trips: DataFrame, grid: ZoneGrid) -> DataFrame:
    """Compute ``n_trips`` per side and zone, including the null zone."""
    grouped = count_trips_by_station_zone(trips, grid).groupBy("side", "zone_name")
    return grouped.agg(F.sum("n_trips").alias("n_trips"))


def compute_zone_totals(trips: DataFrame, grid: ZoneGrid) -> DataFrame:
    """Compute ``n_starts``, ``n_ends`` and ``n_total`` per zone with trips, including the null zone."""
    return (
        count_trips_by_station_zone(trips, grid)
        .groupBy("zone_name")
        .agg(
            *trip_ops.side_total_aggs(F.col("n_trips")),
            F.sum("n_trips").alias("n_total"),
        )
    )


def has_starts_and_ends() -> Column:
    """True for a totals row with a non-null zone and at least one start and one end."""
    return F.expr("zone_name IS NOT NULL AND n_starts > 0 AND n_ends > 0")


def compute_zone_balance(totals: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``net_inflow`` to the zone totals, with zero-filled rows for zones without trips."""
    return (
        totals.join(zones.select("zone_name").distinct(), "zone_name", "full")
        .fillna(0)
        .withColumn("net_inflow", F.col("n_ends") - F.col("n_starts"))
    )


def rank_busiest_zones(totals: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` zones in each ``section``: ``starts``, ``ends`` and ``total``."""
    section_counts = totals.select(
        "zone_name",
        F.col("n_starts").alias("starts"),
        F.col("n_ends").alias("ends"),
        F.when(has_starts_and_ends(), F.col("n_total")).alias("total"),
    ).unpivot("zone_name", None, "section", "n_trips")
    order_by = [F.desc("n_trips"), F.asc_nulls_last("zone_name")]
    ranked = top_k(section_counts.where("n_trips > 0"), order_by, k, per=["section"])
    return ranked.select("section", "rank_no", "zone_name", "n_trips")


def build_choropleth_layer(totals: DataFrame, zones: DataFrame) -> DataFrame:
    """Build GeoJSON features with total trip counts for zones that have both starts and ends."""
    counts = totals.where(has_starts_and_ends()).select(
        "zone_name", F.col("n_total").alias("n_trips")
    )
    feature = build_feature("polygons", zone="zone_name", count="n_trips")
    return (
        parse_zone_shapes(zones)
        .join(counts, "zone_name")
        .select("feature_no", "zone_name", "n_trips", feature.alias("feature"))
    )


def build_flow_matrix(trips: DataFrame, grid: ZoneGrid) -> DataFrame:
    """Compute trip count, share of origin trips and mean distance per origin-destination zone pair."""
    # Scan the trips once, aggregating to one row per pair of locations.
    route_cols = ["start_station_id", "end_station_id", *trip_ops.COORDINATE_COLUMNS]
    routes = routes_with_zones = materialize(trips.groupBy(*route_cols).count())
    points = routes.selectExpr(
        "stack(2, start_lat, start_lon, end_lat, end_lon) AS (lat, lon)"
    )
    zone_lookup = materialize(grid.locate(materialize(points.distinct())))
    for side in trip_ops.SIDE_TIME_COLUMNS:
        routes_with_zones = _with_zone(
            routes_with_zones, zone_lookup, f"{side}_zone", f"{side}_", skewed_as=routes
        )
    distance_m = F.when(trip_ops.has_different_stations(), trip_ops.distance_m())
    mean_distance = F.sum(distance_m * F.col("count")) / F.sum(
        F.when(distance_m.isNotNull(), F.col("count"))
    )
    origin_share = F.col("n_trips") / F.sum("n_trips").over(
        Window.partitionBy("start_zone")
    )
    return (
        routes_with_zones.groupBy("start_zone", "end_zone")
        .agg(F.sum("count").alias("n_trips"), mean_distance.alias("mean_m"))
        .select(
            "start_zone",
            "end_zone",
            "n_trips",
            origin_share.alias("share_of_starts"),
            "mean_m",
        )
    )


def distance_stats(trips: DataFrame, grid: ZoneGrid) -> DataFrame:
    """Compute trip distance statistics per start zone and time of day."""
    valid_trips = (
        trip_ops.get_valid_distance_trips(trips)
        .where(F.col("start_time").isNotNull())
        .withColumn("time_of_day", times.time_of_day("start_time"))
    )
    trips_with_zone = _with_zone(
        valid_trips, _build_zone_lookup(trips, grid), "zone_name", "start_"
    )
    stddev = F.when(F.col("stddev_m") < DISTANCE_TOLERANCE_M, 0.0).otherwise(
        F.col("stddev_m")
    )
    summary = trip_ops.summarize_distances(
        trips_with_zone, ["zone_name", "time_of_day"]
    )
    return summary.withColumn("stddev_m", stddev)


def build_weekday_profile(trips: DataFrame, grid: ZoneGrid) -> DataFrame:
    """Compute mean starts and ends per active day, by zone, start weekday and time of day."""
    group_cols = ["zone_name", "weekday", "time_of_day"]
    return (
        assign_zones_to_sides(trips, grid, F.dayofweek("start_time").alias("weekday"))
        .dropna(subset=["zone_name", "weekday", "time"])
        .withColumn("time_of_day", times.time_of_day("time"))
        .groupBy(*group_cols, "side", times.date_of("time"))
        .agg(F.count("*").alias("n_trips"))
        .groupBy(*group_cols)
        .agg(*trip_ops.side_mean_aggs())
    )


def compute_hourly_traffic(trips: DataFrame, grid: ZoneGrid) -> DataFrame:
    """Compute ``n_starts`` and ``n_ends`` per zone and wall-clock hour."""
    return (
        assign_zones_to_sides(trips, grid)
        .where(F.col("time").isNotNull())
        .groupBy("zone_name", times.truncate_to_hour("time").alias("hour_start"))
        .agg(*trip_ops.side_total_aggs())
    )
