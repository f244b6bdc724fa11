"""Queries for station locations and usage over time."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from roamrank.jobs import maps
from roamrank.operators import demand, stations
from roamrank.sources.readers import read_table
from roamrank.storage.scratch import allocate_scratch_folder
from roamrank.storage.table import VersionedTable

FORECAST_WEEK_START = datetime.date(2024, 4, 24)


def station_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct start and end locations of each station."""
    return stations.get_station_locations(read_table(spark, data_dir, "trips"))


def station_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trip starts and ends at each station location."""
    return stations.count_trips_by_location(read_table(spark, data_dir, "trips"))


def station_directory(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Write each station's location history, with usage periods and a current-location flag."""
    directory = stations.build_station_directory(read_table(spark, data_dir, "trips"))
    return (
        VersionedTable(spark, output or allocate_scratch_folder(spark))
        .replace(directory)
        .read()
    )


def snap_to_nearest_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest known station for each point reported without a station id."""
    return stations.snap_to_stations(read_table(spark, data_dir, "trips"))


def station_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trip starts and ends by station and calendar date."""
    return stations.count_daily_trips(read_table(spark, data_dir, "trips"))


def station_daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's mean starts and ends per active day over the whole period."""
    return stations.compute_daily_means(read_table(spark, data_dir, "trips"))


def station_time_of_day_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean daily starts and ends by station and time of day."""
    return stations.compute_time_of_day_means(read_table(spark, data_dir, "trips"))


def station_time_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each station's mean daily starts and ends per time of day to its locations."""
    return stations.build_time_of_day_profile(read_table(spark, data_dir, "trips"))


def station_weekday_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean starts and ends by station and time of day for Wednesdays and for Sundays."""
    return stations.compute_weekday_means(read_table(spark, data_dir, "trips"))


def heatmap_frames(spark: SparkSession, data_dir: str, output: str = "") -> DataFrame:
    """Write one heat map frame of mean daily starts per time of day, and return their points."""
    trips = read_table(spark, data_dir, "trips")
    return maps.write_heatmap_frames(trips, output or allocate_scratch_folder(spark))


def station_usage_clusters(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Group stations into four clusters by trip start and end times, and write the centroids."""
    clusters = demand.cluster_usage_profiles(read_table(spark, data_dir, "trips"))
    VersionedTable(spark, output or allocate_scratch_folder(spark)).replace(
        clusters.centres
    )
    return clusters.stations


def station_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast trip starts by station and time of day for the week starting 24 April 2024."""
    return demand.forecast_starts(
        read_table(spark, data_dir, "trips"), FORECAST_WEEK_START
    )
