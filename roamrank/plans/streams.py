"""Backfills that replay a stored table through a streaming job in batches and return the result.

Rerunning a backfill with the same ``output`` resumes where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roamrank.sources.readers import read_tables
from roamrank.storage.scratch import allocate_scratch_folder
from roamrank.streaming import model_refresh, ratings, runtime, trips


def _backfill(
    job: Callable[..., StreamingQuery],
    spark: SparkSession,
    data_dir: str,
    output: str,
    streamed: str,
    *static: str,
) -> DataFrame:
    output = output or allocate_scratch_folder(spark)
    stream = runtime.replay_table(spark, data_dir, streamed, f"{output}/replay")
    job(stream, *read_tables(spark, data_dir, *static), output).awaitTermination()
    return runtime.get_result_table(spark, output).read()


def stream_station_traffic(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Incrementally count trip starts and ends by station, date and time of day."""
    return _backfill(trips.station_traffic, spark, data_dir, output, "trips")


def stream_zone_traffic(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Incrementally count trip starts and ends by zone and hour."""
    return _backfill(trips.zone_traffic, spark, data_dir, output, "trips", "zones")


def stream_trip_distance_stats(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Compute daily distance statistics over a stream that may contain duplicate trips."""
    return _backfill(trips.distance_stats, spark, data_dir, output, "trips")


def stream_genre_leaderboard(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Maintain the top ten movies in each of Drama, Comedy and Musical as ratings are upserted."""
    return _backfill(
        ratings.genre_leaderboard, spark, data_dir, output, "movie_ratings", "movies"
    )


def stream_low_rating_feed(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Write each low product rating, with the product title, to a feed exactly once."""
    job = ratings.low_rating_feed
    return _backfill(job, spark, data_dir, output, "product_ratings", "products")


def stream_factor_model_refresh(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Update the factor model by folding in users and movies from incoming rating files."""
    job = model_refresh.refresh_factor_model
    return _backfill(job, spark, data_dir, output, "rating_lines", "movie_ratings")
