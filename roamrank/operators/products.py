"""Product rating analyses over a crawled catalog that may have several rows per product id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamrank.functions.text import null_if_empty
from roamrank.operators.ratings import (
    RATING_COUNT_THRESHOLD,
    pooled_mean,
    aggregate_ratings,
)
from roamrank.scaling.components import connected_components
from roamrank.scaling.joins import is_broadcastable, lookup_join, tiled_join
from roamrank.scaling.ranking import top_k
from roamrank.storage.scratch import materialize

LOW_RATING_THRESHOLD = 3.0


def filter_valid_product_ids(df: DataFrame) -> DataFrame:
    """Drop rows with a null or empty ``product_id``, which is not a valid join key."""
    return df.where(F.col("product_id") != "")


def filter_low_ratings(
    ratings: DataFrame, rating_threshold: float = LOW_RATING_THRESHOLD
) -> DataFrame:
    return filter_valid_product_ids(ratings).where(F.col("rating") < rating_threshold)


def get_product_titles(products: DataFrame) -> DataFrame:
    """Return one row per product with its first non-empty ``title`` in code point order, or null."""
    return (
        filter_valid_product_ids(products)
        .groupBy("product_id")
        .agg(F.min(null_if_empty("title")).alias("title"))
    )


def _drop_empty_titles(products: DataFrame) -> DataFrame:
    """Drop catalog rows with an empty title. Null titles mean unknown and are kept."""
    return (
        filter_valid_product_ids(products)
        .where(~F.col("title").eqNullSafe(""))
        .select("product_id", "title")
    )


def _get_distinct_product_ids(products: DataFrame) -> DataFrame:
    return filter_valid_product_ids(products).select("product_id").distinct()


def _aggregate_product_ratings(
    ratings: DataFrame, rating_threshold: float = LOW_RATING_THRESHOLD
) -> DataFrame:
    n_low = F.count_if(F.col("rating") < rating_threshold).alias("n_low")
    return aggregate_ratings(filter_valid_product_ids(ratings), ["product_id"], n_low)


def _build_product_edges(products: DataFrame, related_ids: Column) -> DataFrame:
    return (
        filter_valid_product_ids(products)
        .select("product_id", F.explode(related_ids).alias("other"))
        .distinct()
    )


def get_low_ratings_with_titles(
    ratings: DataFrame,
    products: DataFrame,
    rating_threshold: float = LOW_RATING_THRESHOLD,
) -> DataFrame:
    """Join low ratings to titles, returning one row per rating and matching catalog row."""
    low_ratings = filter_low_ratings(ratings, rating_threshold).select(
        "product_id", "reviewer_id", "rating"
    )
    titles = _drop_empty_titles(products)
    if is_broadcastable(titles):
        return low_ratings.join(F.broadcast(titles), "product_id")
    return tiled_join(low_ratings, titles, ["product_id"])


def get_low_rated_titles(
    ratings: DataFrame,
    products: DataFrame,
    rating_threshold: float = LOW_RATING_THRESHOLD,
) -> DataFrame:
    """Return the distinct ``(rating, title)`` pairs for ratings below ``rating_threshold``."""
    low_ratings = (
        filter_low_ratings(ratings, rating_threshold)
        .select("product_id", "rating")
        .distinct()
    )
    matched = lookup_join(_drop_empty_titles(products), low_ratings, ["product_id"])
    return matched.select("rating", "title").distinct()


def rank_lowest_rated_titles(
    ratings: DataFrame,
    products: DataFrame,
    rating_threshold: float = LOW_RATING_THRESHOLD,
    k: int = 10,
) -> DataFrame:
    """Return the ``k`` lowest rows of :func:`get_low_rated_titles`, by individual rating, not mean."""
    rated_titles = get_low_rated_titles(ratings, products, rating_threshold)
    return top_k(rated_titles, ["rating", F.asc_nulls_last("title")], k).select(
        "rank_no", *rated_titles.columns
    )


def rank_products_by_lowest_mean(
    ratings: DataFrame,
    products: DataFrame,
    more_than: int = RATING_COUNT_THRESHOLD,
    k: int = 10,
) -> DataFrame:
    """Return the ``k`` catalog products with the lowest mean and over ``more_than`` ratings."""
    eligible_stats = _aggregate_product_ratings(ratings).where(
        F.col("num_ratings") > more_than
    )
    stats_with_titles = eligible_stats.join(get_product_titles(products), "product_id")
    return top_k(stats_with_titles, ["average_rating", "product_id"], k).select(
        "rank_no", "product_id", "title", "average_rating", "num_ratings", "n_low"
    )


def summarize_brands(
    ratings: DataFrame,
    products: DataFrame,
    rating_threshold: float = LOW_RATING_THRESHOLD,
) -> DataFrame:
    """Compute product and rating counts, mean rating and low-rating share per normalized brand."""
    brand = F.min(null_if_empty(F.lower(F.trim("brand")))).alias("brand")
    return (
        filter_valid_product_ids(products)
        .groupBy("product_id")
        .agg(brand)
        .join(
            _aggregate_product_ratings(ratings, rating_threshold), "product_id", "left"
        )
        .groupBy("brand")
        .agg(
            F.count("*").alias("n_products"),
            F.coalesce(F.sum("num_ratings"), F.lit(0)).alias("num_ratings"),
            pooled_mean().alias("average_rating"),
            (F.sum("n_low") / F.sum("num_ratings")).alias("low_share"),
        )
    )


def find_better_alternatives(
    ratings: DataFrame,
    products: DataFrame,
    rating_threshold: float = LOW_RATING_THRESHOLD,
    more_than: int = RATING_COUNT_THRESHOLD,
) -> DataFrame:
    """Find the best-rated also-bought or also-viewed alternative to each product with a low mean."""
    product_stats = materialize(
        _aggregate_product_ratings(ratings).join(
            _get_distinct_product_ids(products), "product_id"
        )
    )
    low_rated = product_stats.where(F.col("average_rating") < rating_threshold).select(
        "product_id", "average_rating"
    )
    candidates = product_stats.where(F.col("num_ratings") > more_than).selectExpr(
        "product_id AS other", "average_rating AS other_rating"
    )
    edges = _build_product_edges(
        products, F.flatten(F.array_compact(F.array("also_buy", "also_viewed")))
    )
    best_alternatives = (
        lookup_join(
            lookup_join(edges, low_rated, ["product_id"]), candidates, ["other"]
        )
        .where(F.col("other_rating") > F.col("average_rating"))
        .groupBy("product_id")
        .agg(
            F.count("*").alias("n_candidates"),
            F.min(F.struct(-F.col("other_rating"), "other"))["other"].alias(
                "alternative_id"
            ),
            F.max("other_rating").alias("alternative_rating"),
        )
    )
    return low_rated.join(best_alternatives, "product_id", "left").fillna(
        {"n_candidates": 0}
    )


def find_copurchase_groups(ratings: DataFrame, products: DataFrame) -> DataFrame:
    """Return each product's also-bought connected component, with its size and mean rating."""
    product_ids = materialize(_get_distinct_product_ids(products))
    edges = lookup_join(
        _build_product_edges(products, F.col("also_buy")),
        product_ids.toDF("other"),
        ["other"],
    )
    components = connected_components(edges).toDF("product_id", "group_id")
    members = product_ids.join(components, "product_id", "left").selectExpr(
        "product_id", "coalesce(group_id, product_id) AS group_id"
    )
    group_stats = (
        members.join(_aggregate_product_ratings(ratings), "product_id", "left")
        .groupBy("group_id")
        .agg(F.count("*").alias("group_size"), pooled_mean().alias("group_rating"))
    )
    members_with_stats = lookup_join(members, materialize(group_stats), ["group_id"])
    return members_with_stats.select("product_id", *group_stats.columns)
