"""Deduplicate ratings, products and places to their current version, and diff merge results.

A version is a row tagged with the ``line_id`` of its input line, or null for the initial load.
Each merge rule selects the top version under a fixed ordering, so merges are idempotent and
independent of arrival order and batching.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamrank.functions import geo
from roamrank.functions.text import null_if_empty
from roamrank.operators.ratings import USER_MOVIE_KEYS
from roamrank.scaling.ranking import top_k
from roamrank.sources import schemas


def as_initial_versions(df: DataFrame) -> DataFrame:
    """Mark rows as part of the initial load by adding a null ``line_id``."""
    return df.withColumn("line_id", F.lit(None).cast("bigint"))


def current_ratings(versions: DataFrame) -> DataFrame:
    """Return the latest rating per user and movie.

    Ties are broken by highest ``line_id``, then highest rating.
    """
    latest = F.max(F.struct("rated_epoch", "line_id", "rating")).alias("latest")
    current = (
        versions.groupBy(*USER_MOVIE_KEYS)
        .agg(latest)
        .select(*USER_MOVIE_KEYS, "latest.*")
    )
    return current.select(*schemas.MOVIE_RATINGS, "line_id")


def current_products(versions: DataFrame) -> DataFrame:
    """Return the latest version of each product by ``line_id``.

    Products with only initial versions keep the first row by title, brand and price.
    """
    tiebreak_columns = ["title", "brand", "price"]
    other_columns = [name for name in schemas.PRODUCTS if name not in tiebreak_columns]
    order = [
        F.desc_nulls_last("line_id"),
        *map(F.asc_nulls_last, tiebreak_columns + other_columns),
    ]
    return top_k(versions, order, 1, per=["product_id"]).drop("rank_no")


def current_places(versions: DataFrame) -> DataFrame:
    """Return the latest version of each place by ``line_id``, falling back to its initial row."""
    return top_k(versions, [F.desc_nulls_last("line_id")], 1, per=["place_id"]).drop(
        "rank_no"
    )


def diff_catalog(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each product in the merged catalog as ``inserted``, ``replaced`` or ``kept``."""
    existing_ids = (
        before.select("product_id").distinct().withColumn("known", F.lit(True))
    )
    outcome = (
        F.when(F.col("line_id").isNull(), "kept")
        .when(F.col("known"), "replaced")
        .otherwise("inserted")
    )
    return after.join(existing_ids, "product_id", "left").select(
        "product_id", "title", "brand", "price", outcome.alias("outcome")
    )


def diff_places(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label places as ``inserted``, ``updated`` or ``unchanged``, with ``moved_km`` for updates."""
    previous = before.select("place_id", _normalised_place_struct().alias("old"))
    outcome = (
        F.when(F.col("old").isNull(), "inserted")
        .when(F.col("old") == _normalised_place_struct(), "unchanged")
        .otherwise("updated")
    )
    moved_km = geo.distance_km("old.lat", "old.lon", "lat", "lon")
    return (
        after.join(previous, "place_id", "left")
        .withColumn("outcome", outcome)
        .withColumn("moved_km", F.when(F.col("outcome") == "updated", moved_km))
        .select(
            "place_id", "place_name", "seats_count", "lat", "lon", "outcome", "moved_km"
        )
    )


def _normalised_place_struct() -> Column:
    """Build a struct of all place columns, with empty strings normalised to null.

    CSV cannot distinguish the two, so they must compare as equal.
    """
    return F.struct(
        *[
            null_if_empty(name).alias(name) if dtype == "string" else name
            for name, dtype in schemas.PLACES.items()
        ]
    )
