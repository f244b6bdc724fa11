"""Queries that run the eight reports with default parameters, individually or as a batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roamrank.jobs import reports, runner
from roamrank.sources.readers import table_path
from roamrank.storage.scratch import allocate_scratch_folder


def _get_table_paths(data_dir: str, *table_names: str) -> list[str]:
    return [table_path(data_dir, table_name) for table_name in table_names]


def place_distance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten places nearest the city centre, and the ten closest and ten farthest pairs."""
    return reports.place_distance_report(spark, *_get_table_paths(data_dir, "places"))


def product_rating_report(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Report the mean product rating and ten lowest (rating, title) pairs, with a CSV export."""
    input_paths = _get_table_paths(data_dir, "product_ratings", "products")
    return reports.product_rating_report(
        spark, *input_paths, output or allocate_scratch_folder(spark)
    )


def similar_movies_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten movies in the movies table most similar to movie 589 by user ratings."""
    return reports.similar_movies_report(
        spark, *_get_table_paths(data_dir, "movie_ratings", "movies")
    )


def zone_traffic_report(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Report the twenty busiest zones by trip starts, ends and total, and export the map data."""
    input_paths = _get_table_paths(data_dir, "trips", "zones")
    return reports.zone_traffic_report(
        spark, *input_paths, output or allocate_scratch_folder(spark)
    )


def trip_distance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the max, mean, standard deviation and exact median of inter-station trip distances."""
    return reports.trip_distance_report(spark, *_get_table_paths(data_dir, "trips"))


def station_traffic_report(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Report mean trip starts and ends per station and month.

    Includes daily, time-of-day, Wednesday and Sunday breakdowns.
    """
    input_paths = _get_table_paths(data_dir, "trips")
    return reports.station_traffic_report(
        spark, *input_paths, output or allocate_scratch_folder(spark)
    )


def genre_rankings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the movie count and four top-ten rankings for each of Drama, Comedy and Musical."""
    return reports.genre_rankings_report(
        spark, *_get_table_paths(data_dir, "movie_ratings", "movies")
    )


def recommender_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the error of the factor model and the training-mean baseline on a 20% test set."""
    return reports.recommender_evaluation(
        spark, *_get_table_paths(data_dir, "movie_ratings")
    )


def run_all_reports(spark: SparkSession, data_dir: str, output: str = "") -> DataFrame:
    """Write all eight reports, skipping completed ones, and return the row count of each."""
    return runner.run_reports(spark, data_dir, output or allocate_scratch_folder(spark))
