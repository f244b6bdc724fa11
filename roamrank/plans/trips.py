"""Queries for individual trips and routes between stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roamrank.operators import fleet, network, trips
from roamrank.sources.readers import read_table

TRIP_COLUMNS = (
    "bike_id",
    "start_time",
    "stop_time",
    "start_station_id",
    "end_station_id",
)
TIME_OF_DAY_COLUMNS = ("start_time_of_day", "end_time_of_day")


def trip_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance in metres of each trip between two different stations."""
    distances = trips.compute_trip_distances(read_table(spark, data_dir, "trips"))
    return distances.select("bike_id", "start_time", *fleet.ROUTE_COLUMNS, "distance_m")


def time_of_day_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every trip with its start and end time-of-day buckets."""
    return trips.with_times_of_day(read_table(spark, data_dir, "trips")).select(
        *TRIP_COLUMNS, *TIME_OF_DAY_COLUMNS
    )


def weekday_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips starting on a Wednesday or Sunday, with start and end time-of-day buckets."""
    filtered_trips = trips.filter_by_start_weekday(read_table(spark, data_dir, "trips"))
    return trips.with_times_of_day(filtered_trips).select(
        *TRIP_COLUMNS, "weekday", *TIME_OF_DAY_COLUMNS
    )


def approx_trip_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate trip distance percentiles, per month and overall."""
    return trips.approx_distance_quantiles(read_table(spark, data_dir, "trips"))


def top_routes_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's ten most frequent destinations, with trip share and median duration."""
    return fleet.top_routes(read_table(spark, data_dir, "trips"))


def bike_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect relocations, where a bike's start station differs from its previous end station."""
    return fleet.bike_relocations(read_table(spark, data_dir, "trips"))


def station_daily_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bikes and free docks each station needs to meet each day's demand."""
    return fleet.daily_imbalance(read_table(spark, data_dir, "trips"))


def fleet_usage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distinct bikes used, peak concurrent usage and total ride time per hour."""
    return fleet.hourly_usage(read_table(spark, data_dir, "trips"))


def station_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the long-run distribution of bikes across stations using PageRank over trips."""
    return network.compute_station_pagerank(read_table(spark, data_dir, "trips"))


def station_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect service areas with mostly internal trips, and each station's internal trip share."""
    return network.detect_service_areas(read_table(spark, data_dir, "trips"))
