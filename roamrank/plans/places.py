"""Spatial queries on the places table (cafes and restaurants)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roamrank.operators import density, places
from roamrank.sources.readers import read_table
from roamrank.storage.scratch import materialize, allocate_scratch_folder
from roamrank.storage.table import VersionedTable

SEARCH_RADIUS_KM = 0.1


def distance_to_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance from each place to the city centre."""
    return places.with_distance_to_point(read_table(spark, data_dir, "places"))


def nearest_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten places nearest the city centre."""
    return places.find_nearest_places(read_table(spark, data_dir, "places"))


def place_pairs_within_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairs of places at most 100 metres apart."""
    return places.find_pairs_within_radius(
        read_table(spark, data_dir, "places"), SEARCH_RADIUS_KM
    )


def _find_extreme_pairs_with_names(
    spark: SparkSession, data_dir: str, *kinds: str
) -> DataFrame:
    places_df = read_table(spark, data_dir, "places")
    return places.with_pair_names(
        places.find_extreme_pairs(places_df, kinds=kinds), places_df
    )


def closest_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten closest pairs of places."""
    return _find_extreme_pairs_with_names(spark, data_dir, "closest").drop("kind")


def farthest_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten farthest pairs of places."""
    return _find_extreme_pairs_with_names(spark, data_dir, "farthest").drop("kind")


def extreme_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten closest and ten farthest pairs of places, using a shared spatial index."""
    return _find_extreme_pairs_with_names(spark, data_dir, "closest", "farthest")


def district_extreme_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closest and the farthest pair of places within each district."""
    return places.find_district_extreme_pairs(read_table(spark, data_dir, "places"))


def nearest_places_per_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours of each place."""
    return places.find_nearest_neighbours(read_table(spark, data_dir, "places"))


def place_density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster places with DBSCAN; core points have at least four neighbours within 100 metres."""
    return density.cluster_by_density(
        read_table(spark, data_dir, "places"), SEARCH_RADIUS_KM
    )


def place_register_consolidation(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Deduplicate places, write one row per venue, and return the place-to-venue mapping."""
    places_df = read_table(spark, data_dir, "places")
    venue_mapping_df = materialize(density.resolve_venues(places_df))
    canonical_df = places_df.join(
        venue_mapping_df.where("place_id = venue_id"), "place_id", "left_semi"
    )
    VersionedTable(spark, output or allocate_scratch_folder(spark)).replace(
        canonical_df
    )
    return venue_mapping_df


def approx_pair_distance_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the CDF of pairwise distances between places, in 5 km steps up to 5,000 km."""
    return places.estimate_pair_distance_cdf(read_table(spark, data_dir, "places"))
