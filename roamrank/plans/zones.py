"""Queries for trips by city zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roamrank.jobs import maps
from roamrank.operators import stations, zone_traffic
from roamrank.operators.zones import ZoneGrid
from roamrank.sources.readers import read_tables
from roamrank.storage.scratch import allocate_scratch_folder


def _load_trips_and_grid(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, ZoneGrid]:
    trips, zones = read_tables(spark, data_dir, "trips", "zones")
    return trips, ZoneGrid.build(zones)


def _load_totals_and_zones(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    trips, zones = read_tables(spark, data_dir, "trips", "zones")
    return zone_traffic.compute_zone_totals(trips, ZoneGrid.build(zones)), zones


def station_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the zone containing each reported location, with or without a station id."""
    trips, grid = _load_trips_and_grid(spark, data_dir)
    return grid.locate(stations.get_station_locations(trips).drop("side").distinct())


def station_zone_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trip starts and ends at each station location and attach its containing zone."""
    return zone_traffic.count_trips_by_station_zone(
        *_load_trips_and_grid(spark, data_dir)
    )


def zone_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trip starts and ends by zone, including those outside any zone."""
    return zone_traffic.count_trips_by_zone(*_load_trips_and_grid(spark, data_dir))


def two_sided_zone_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return start, end and total counts for zones that have both starts and ends."""
    totals, _ = _load_totals_and_zones(spark, data_dir)
    return totals.where(zone_traffic.has_starts_and_ends())


def zone_trip_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return starts, ends, total and net inflow for every zone, including zero counts."""
    return zone_traffic.compute_zone_balance(*_load_totals_and_zones(spark, data_dir))


def busiest_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top twenty zones by starts, ends and total, combining features that share a name."""
    totals, _ = _load_totals_and_zones(spark, data_dir)
    return zone_traffic.rank_busiest_zones(totals)


def zone_choropleth_layer(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Write each zone's geometry with its trip total as GeoJSON features."""
    totals, zones = _load_totals_and_zones(spark, data_dir)
    return maps.write_choropleth_layer(
        totals, zones, output or allocate_scratch_folder(spark)
    )


def zone_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the zone origin-destination matrix of trip counts and mean distances."""
    return zone_traffic.build_flow_matrix(*_load_trips_and_grid(spark, data_dir))


def zone_distance_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the max, mean, stddev and exact median of distance by start zone and time of day."""
    return zone_traffic.distance_stats(*_load_trips_and_grid(spark, data_dir))


def zone_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean starts and ends by zone and time of day for each day of the week."""
    return zone_traffic.build_weekday_profile(*_load_trips_and_grid(spark, data_dir))
