"""Queries on the product catalog and product ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roamrank.operators import products, ratings
from roamrank.sources import sinks
from roamrank.sources.readers import read_table, read_tables
from roamrank.storage.scratch import allocate_scratch_folder


def _read_ratings_and_catalog(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "product_ratings", "products")


def mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of all product ratings."""
    return ratings.mean_rating(read_table(spark, data_dir, "product_ratings"))


def low_ratings_with_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ratings below 3, joined to their product titles."""
    return products.get_low_ratings_with_titles(
        *_read_ratings_and_catalog(spark, data_dir)
    )


def distinct_low_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (rating, title) pairs with a rating below 3."""
    return products.get_low_rated_titles(*_read_ratings_and_catalog(spark, data_dir))


def lowest_rated_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten distinct (rating, title) pairs with the lowest ratings."""
    return products.rank_lowest_rated_titles(
        *_read_ratings_and_catalog(spark, data_dir)
    )


def low_rated_titles_export(
    spark: SparkSession, data_dir: str, output: str = "", single_file: bool = False
) -> DataFrame:
    """Export the distinct (rating, title) pairs rated below 3 to CSV and read the export back."""
    low_ratings_df = distinct_low_ratings(spark, data_dir)
    export_dir = sinks.export_csv(
        low_ratings_df, output or allocate_scratch_folder(spark), single_file
    )
    return sinks.read_csv_export(spark, export_dir, dict(low_ratings_df.dtypes))


def lowest_mean_rated_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bottom ten products by mean rating, among those with over ten ratings."""
    return products.rank_products_by_lowest_mean(
        *_read_ratings_and_catalog(spark, data_dir)
    )


def brand_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating and the share of low ratings per brand."""
    return products.summarize_brands(*_read_ratings_and_catalog(spark, data_dir))


def better_rated_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the highest-rated also-bought or also-viewed alternative to each low-rated product."""
    return products.find_better_alternatives(
        *_read_ratings_and_catalog(spark, data_dir)
    )


def copurchase_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the co-purchase graph and the mean rating of each."""
    return products.find_copurchase_groups(*_read_ratings_and_catalog(spark, data_dir))
