"""Ingestion queries that parse raw input files and merge them into the target tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamrank.functions.times import date_of
from roamrank.jobs import loads, validation
from roamrank.operators import merges
from roamrank.sources import geojson, inference, lines, schemas
from roamrank.sources.readers import read_table, read_tables
from roamrank.storage.scratch import allocate_scratch_folder


def places_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse place CSV lines into typed columns, keeping the parseable fields of malformed rows."""
    parsed_df = lines.parse_place_lines(read_table(spark, data_dir, "place_lines"))
    return parsed_df.select("line_id", *schemas.PLACES, "malformed")


def trips_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse trip CSV lines into typed columns with timezone-naive times and flag malformed rows."""
    parsed_df = lines.parse_trip_lines(read_table(spark, data_dir, "trip_lines"))
    return parsed_df.select("line_id", *schemas.TRIPS, "malformed")


def ratings_csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column names and types of each ratings file to reveal schema drift."""
    return inference.infer_file_schemas(read_table(spark, data_dir, "rating_lines"))


def catalog_json_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse crawled catalog JSON lines with the declared schema and flag malformed rows."""
    parsed_df = lines.parse_catalog_lines(read_table(spark, data_dir, "catalog_lines"))
    return parsed_df.select("line_id", *schemas.PRODUCTS, "malformed")


def zones_geojson_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode zone polygons and multipolygons into one table of numbered vertices."""
    return geojson.explode_zone_vertices(
        geojson.parse_zone_shapes(read_table(spark, data_dir, "zones"))
    )


def trip_validation(spark: SparkSession, data_dir: str, output: str = "") -> DataFrame:
    """Write valid trips, quarantine invalid and duplicate ones, and count by date and verdict."""
    trips_df = read_table(spark, data_dir, "trips")
    return validation.validate_trips(
        trips_df, output or allocate_scratch_folder(spark)
    ).counts()


def trips_incremental_load(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Append incoming trips, skipping duplicates, and return the table's row counts by date."""
    raw_lines_df, trips_df = read_tables(spark, data_dir, "trip_lines", "trips")
    merged_df = loads.load_trips(
        raw_lines_df, output or allocate_scratch_folder(spark), trips_df
    ).read()
    return merged_df.groupBy(date_of("start_time").alias("trip_date")).agg(
        F.count_if(~F.col("delivered")).alias("n_before"),
        F.count_if("delivered").alias("n_added"),
        F.count("*").alias("n_after"),
    )


def movie_ratings_upsert(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Upsert incoming ratings and return the latest rating per user and movie, with its origin."""
    raw_lines_df, ratings_df = read_tables(
        spark, data_dir, "rating_lines", "movie_ratings"
    )
    merged_df = loads.load_movie_ratings(
        raw_lines_df, output or allocate_scratch_folder(spark), ratings_df
    ).read()
    origin_expr = "if(line_id IS NULL, 'stored', 'delivered') AS origin"
    return merged_df.selectExpr(*schemas.MOVIE_RATINGS, origin_expr)


def catalog_upsert(spark: SparkSession, data_dir: str, output: str = "") -> DataFrame:
    """Upsert crawled products and return one row per product, marked inserted, replaced or kept."""
    raw_lines_df, products_df = read_tables(
        spark, data_dir, "catalog_lines", "products"
    )
    merged_df = loads.load_catalog(
        raw_lines_df, output or allocate_scratch_folder(spark), products_df
    ).read()
    return merges.diff_catalog(products_df, merged_df)


def places_upsert(spark: SparkSession, data_dir: str, output: str = "") -> DataFrame:
    """Upsert incoming places and return each place with its merge outcome and distance moved."""
    raw_lines_df, places_df = read_tables(spark, data_dir, "place_lines", "places")
    merged_df = loads.load_places(
        raw_lines_df, output or allocate_scratch_folder(spark), places_df
    ).read()
    return merges.diff_places(places_df, merged_df)
