"""The eight report jobs. Each reads its input paths and returns a DataFrame.

An input may be Parquet or its native text format; see :func:`roamrank.sources.readers.read_input`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamrank.jobs.maps import write_choropleth_layer
from roamrank.operators import (
    evaluation,
    genres,
    places,
    products,
    ratings,
    similarity,
    stations,
    trips,
    zone_traffic,
)
from roamrank.operators.factors import FactorSettings, fit_factors
from roamrank.operators.zones import ZoneGrid, deduplicate_zones
from roamrank.scaling.ranking import union_sections
from roamrank.sources import schemas
from roamrank.sources.readers import read_csv, read_input, parse_input_location
from roamrank.sources.sinks import write_csv_report
from roamrank.storage.scratch import materialize
from roamrank.storage.table import VersionedTable

LOWEST_RATED_FILE = "lowest_rated.csv"
MAP_FOLDER = "map"
PROFILE_FOLDER = "time_of_day_profile"


def place_distance_report(
    spark: SparkSession,
    places_path: str,
    point: tuple[float, float] = places.CITY_CENTRE,
    k: int = 10,
) -> DataFrame:
    """Find the places nearest to a point, and the closest and farthest pairs of places."""
    places_df = read_input(spark, places_path, "places")
    nearest_df = places.find_nearest_places(places_df, point, k).selectExpr(
        "'nearest' AS kind",
        "rank_no",
        "place_id AS id_a",
        "place_name AS name_a",
        "distance_km",
    )
    pairs_df = places.with_pair_names(
        places.find_extreme_pairs(places_df, k), places_df
    )
    return nearest_df.unionByName(pairs_df, allowMissingColumns=True).selectExpr(
        "kind AS section", "rank_no", "id_a", "name_a", "id_b", "name_b", "distance_km"
    )


def product_rating_report(
    spark: SparkSession,
    ratings_path: str,
    products_path: str,
    output: str,
    below: float = products.LOW_RATING_THRESHOLD,
    k: int = 10,
) -> DataFrame:
    """Report the mean product rating and the lowest-rated titles (saved to lowest_rated.csv)."""
    ratings_df = read_input(spark, ratings_path, "product_ratings")
    products_df = read_input(spark, products_path, "products")
    lowest_df = materialize(
        products.rank_lowest_rated_titles(ratings_df, products_df, below, k)
    )
    write_csv_report(
        lowest_df.select("rating", "title"),
        f"{output}/{LOWEST_RATED_FILE}",
        order=["rating", F.asc_nulls_last("title")],
    )
    mean_df = ratings.mean_rating(ratings_df).selectExpr(
        "1 AS rank_no", "mean_rating AS rating"
    )
    return union_sections({"mean": mean_df, "lowest": lowest_df})


def similar_movies_report(
    spark: SparkSession,
    ratings_path: str,
    movies_path: str,
    target: int = similarity.TARGET_MOVIE_ID,
    k: int = 10,
) -> DataFrame:
    """Find the movies most similar to a target movie, based on user ratings."""
    ratings_df = read_input(spark, ratings_path, "movie_ratings")
    movies_df = read_input(spark, movies_path, "movies")
    return similarity.rank_by_similarity(
        similarity.compute_similarity_to_movie(ratings_df, target), movies_df, k
    )


def zone_traffic_report(
    spark: SparkSession, trips_path: str, zones_path: str, output: str, k: int = 20
) -> DataFrame:
    """Rank the busiest zones by starts, ends and total, and write all zone totals as a map layer.

    This report deduplicates zones by name, keeping the geometry of the last feature.
    """
    trips_df = read_input(spark, trips_path, "trips")
    zones_df = deduplicate_zones(read_input(spark, zones_path, "zones"))
    totals_df = materialize(
        zone_traffic.compute_zone_totals(trips_df, ZoneGrid.build(zones_df))
    )
    write_choropleth_layer(totals_df, zones_df, f"{output}/{MAP_FOLDER}")
    return zone_traffic.rank_busiest_zones(totals_df, k)


def trip_distance_report(spark: SparkSession, trips_path: str) -> DataFrame:
    """Compute the max, mean, standard deviation and exact median of inter-station trip distance."""
    return trips.distance_stats(read_input(spark, trips_path, "trips"))


def station_traffic_report(
    spark: SparkSession, trips_path: str, output: str
) -> DataFrame:
    """Report monthly mean starts and ends per station: daily, by time of day, Wednesdays, Sundays.

    The time-of-day means are also written with station coordinates, sorted by station.
    """
    counts_df = materialize(
        stations.compute_base_counts(read_input(spark, trips_path, "trips"))
    )
    report_df = materialize(stations.roll_up_monthly_traffic(counts_df))
    means_df = report_df.where(F.col("section") == "time_of_day").selectExpr(
        "trip_month",
        "station_id",
        "time_of_day",
        "stack(2, 'start', mean_starts, 'end', mean_ends) AS (side, mean_trips)",
    )
    locations_df = materialize(counts_df.select(*stations.LOCATION_KEYS).distinct())
    profile_df = stations.with_locations(
        means_df.dropna(subset=["mean_trips"]), locations_df
    )
    sorted_df = profile_df.orderBy(
        "station_id", "time_of_day", "trip_month", "side", "lat", "lon"
    )
    VersionedTable(spark, f"{output}/{PROFILE_FOLDER}").replace(sorted_df)
    return report_df


def genre_rankings_report(
    spark: SparkSession,
    ratings_path: str,
    movies_path: str,
    genre_names: Sequence[str] = genres.REPORT_GENRES,
    more_than: int = ratings.RATING_COUNT_THRESHOLD,
    k: int = 10,
) -> DataFrame:
    """Count each selected genre's movies and list its most rated, least rated, best and worst."""
    ratings_df = read_input(spark, ratings_path, "movie_ratings")
    movies_df = read_input(spark, movies_path, "movies")
    counts_df = genres.genre_counts(movies_df, genre_names).selectExpr(
        "'count' AS section", "*"
    )
    rankings_df = genres.rank_movies_by_genre(
        genres.movie_stats(ratings_df, movies_df, genre_names, more_than), k=k
    )
    return counts_df.unionByName(rankings_df, allowMissingColumns=True)


def recommender_evaluation(
    spark: SparkSession, ratings_path: str, seed: int = 42
) -> DataFrame:
    """Compare the factor model's error on held-out ratings with a training-mean baseline."""
    train_df, test_df = ratings.split_train_test(
        _read_inferred_ratings(spark, ratings_path), seed
    )
    model = fit_factors(train_df, FactorSettings(seed=seed))
    # Materialize the test set: it is a small part of the data and is read up to three times.
    return evaluation.compare_with_baseline(
        model, train_df, materialize(test_df), model.trained_on
    )


def _read_inferred_ratings(spark: SparkSession, location: str) -> DataFrame:
    """Read movie ratings, allowing CSV files to omit the timestamp column.

    The CSV schema is inferred and then validated, so text in a numeric column raises an error.
    """
    file_format, path = parse_input_location(location)
    if file_format != "csv":
        return read_input(spark, location, "movie_ratings")
    inferred_df = read_csv(spark, path).withColumnsRenamed(schemas.RATING_FILE_COLUMNS)
    ratings_df = inferred_df.withColumn("rated_epoch", F.lit(None).cast("bigint"))
    return schemas.enforce_schema(ratings_df, "movie_ratings")
