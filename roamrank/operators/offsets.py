"""Baseline rating model: a global mean plus a rater bias and an item bias."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamrank.operators.ratings import USER_MOVIE_KEYS, pooled_mean, aggregate_ratings
from roamrank.scaling.fixed_point import solve_fixed_point
from roamrank.scaling.joins import lookup_join, repeated_lookup
from roamrank.storage.scratch import materialize

PRODUCT_RATING_KEY = ("reviewer_id", "product_id")
PRODUCT_RATING_RANGE = (1.0, 5.0)


class BiasModel(NamedTuple):
    """The global ``mean``, plus the id and bias ``value`` of each rater and each item."""

    mean: float | None
    raters: DataFrame
    items: DataFrame


def fit_biases(
    ratings: DataFrame, key_columns: Sequence[str], penalty: float, tolerance: float
) -> BiasModel:
    """Fit rater and item biases that minimise squared error with an L2 ``penalty``.

    Uses alternating least squares: with one side's biases fixed, the other side's optimal biases
    are damped means of the residuals. The two sides are updated in turn until convergence.
    """
    rater_key, item_key = key_columns
    pair_stats = materialize(
        aggregate_ratings(ratings, key_columns).drop("average_rating")
    )
    mean = pair_stats.agg(pooled_mean()).first()[0]
    residual = F.col("rating_sum") - F.col("num_ratings") * (F.col("value") + mean)
    bias = (F.sum(residual) / (F.sum("num_ratings") + penalty)).alias("value")
    raters, items = (
        materialize(pair_stats.select(key).distinct()).withColumn("value", F.lit(0.0))
        for key in key_columns
    )
    with (
        repeated_lookup(pair_stats, [item_key], sized_like=items) as join_items,
        repeated_lookup(pair_stats, [rater_key], sized_like=raters) as join_raters,
    ):

        def update_biases(item_biases: DataFrame) -> DataFrame:
            rater_biases = join_items(item_biases).groupBy(rater_key).agg(bias)
            return join_raters(rater_biases).groupBy(item_key).agg(bias)

        items = solve_fixed_point(items, update_biases, tolerance)
    raters = lookup_join(pair_stats, items, [item_key]).groupBy(rater_key).agg(bias)
    return BiasModel(mean, raters, items)


def compute_adjusted_movie_ratings(
    ratings: DataFrame, penalty: float = 10.0, tolerance: float = 1e-8
) -> DataFrame:
    """Return each movie's raw mean rating and its mean adjusted for rater bias and sample size."""
    model = fit_biases(ratings, USER_MOVIE_KEYS, penalty, tolerance)
    adjusted = (F.col("value") + model.mean).alias("adjusted_rating")
    return (
        aggregate_ratings(ratings, ["movie_id"])
        .join(model.items, "movie_id")
        .select("movie_id", "num_ratings", "average_rating", adjusted)
    )


def predict_product_ratings(
    train: DataFrame, test: DataFrame, penalty: float = 4.0
) -> DataFrame:
    """Predict a rating for each test row; ``is_cold`` flags an unseen reviewer or product.

    Most reviewers have one or two ratings, too few to learn preferences from. A bias model still
    works and handles cold starts: an unseen reviewer or product has a bias of 0.
    """
    model = fit_biases(train, PRODUCT_RATING_KEY, penalty, tolerance=0.01)
    rater_key, item_key = PRODUCT_RATING_KEY
    scored = lookup_join(
        test, materialize(model.raters).toDF(rater_key, "leniency"), [rater_key], "left"
    )
    scored = lookup_join(
        scored, model.items.toDF(item_key, "quality"), [item_key], "left"
    )
    min_rating, max_rating = PRODUCT_RATING_RANGE
    baseline = (min_rating + max_rating) / 2 if model.mean is None else model.mean
    estimate = F.expr("coalesce(leniency, 0) + coalesce(quality, 0)") + baseline
    return scored.select(
        *test.columns,
        F.expr("leniency IS NULL OR quality IS NULL").alias("is_cold"),
        F.greatest(F.lit(min_rating), F.least(F.lit(max_rating), estimate)).alias(
            "prediction"
        ),
    )
