"""Model evaluation on held-out ratings. Test rows are never used for training."""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamrank.functions.numbers import rmse
from roamrank.operators.factors import (
    FactorModel,
    FactorSettings,
    RatingSummary,
    TrainingSet,
)
from roamrank.operators.genres import explode_genres
from roamrank.operators.ratings import (
    USER_MOVIE_KEYS,
    mean_rating,
    average_duplicate_ratings,
    drop_null_ratings,
    aggregate_ratings,
    split_bucket,
)
from roamrank.scaling.joins import lookup_join
from roamrank.scaling.ranking import top_k
from roamrank.scaling.tasks import run_concurrently
from roamrank.storage.scratch import materialize

TRIAL_SCHEMA = (
    "factor_rank int, regularisation double, n_scored bigint, baseline_rmse double, "
    "validation_rmse double, is_best boolean"
)


def with_baseline(train: DataFrame, test: DataFrame) -> DataFrame:
    """Add the mean training rating to ``test`` as the ``baseline`` prediction."""
    mean = mean_rating(train).first()[0]
    return test.withColumn("baseline", F.lit(mean).cast("double"))


def baseline_error(train: DataFrame, test: DataFrame) -> DataFrame:
    """Return one row with the RMSE of predicting the training mean for every test row."""
    scored = with_baseline(train, test)
    return scored.agg(
        F.count("*").alias("n_test"), rmse("baseline").alias("baseline_rmse")
    )


def compare_with_baseline(
    model: FactorModel,
    train: DataFrame,
    test: DataFrame,
    summary: RatingSummary | None = None,
) -> DataFrame:
    """Return one row with the baseline RMSE on all test rows and the model RMSE on scored rows.

    ``train`` is not read if its ``summary`` is provided.
    """
    n_train, mean = summary or train.agg(F.count("*"), F.avg("rating")).first()
    train_mean = F.lit(mean).cast("double")
    return model.predict(test).agg(
        F.lit(n_train).cast("bigint").alias("n_train"),
        F.count("*").alias("n_test"),
        train_mean.alias("train_mean"),
        rmse(train_mean).alias("baseline_rmse"),
        F.count("prediction").alias("n_scored"),
        rmse("prediction").alias("model_rmse"),
    )


def error_by_genre(
    model: FactorModel, train: DataFrame, test: DataFrame, movies: DataFrame
) -> DataFrame:
    """Return test and scored row counts per genre, with baseline and model RMSE on scored rows."""
    movie_errors = (
        model.predict(with_baseline(train, test))
        .groupBy("movie_id")
        .agg(
            F.count("*").alias("tested"),
            F.count("prediction").alias("scored"),
            F.expr(
                "sum(pow(baseline - rating, 2)) FILTER (WHERE prediction IS NOT NULL) AS base"
            ),
            F.expr("sum(pow(prediction - rating, 2)) AS model"),
        )
    )
    return (
        movie_errors.join(explode_genres(movies), "movie_id")
        .groupBy("genre")
        .agg(
            F.sum("tested").alias("n_test"),
            F.sum("scored").alias("n_scored"),
            F.expr("sqrt(sum(base) / sum(scored)) AS baseline_rmse"),
            F.expr("sqrt(sum(model) / sum(scored)) AS model_rmse"),
        )
    )


def evaluate_ndcg(
    model: FactorModel, train: DataFrame, test: DataFrame, k: int = 10
) -> DataFrame:
    """Compute mean NDCG@k for each user's held-out movies, ranked by movie mean and by the model.

    A movie's gain is the user's mean rating of it. Users with fewer than two scorable movies are
    excluded.
    """
    movie_means = aggregate_ratings(train, ["movie_id"]).select(
        "movie_id", "average_rating"
    )
    pairs = materialize(average_duplicate_ratings(test))
    scored = lookup_join(
        model.predict(pairs), movie_means, ["movie_id"], skewed_as=pairs
    )
    orderings = {"ideal": "rating", "baseline": "average_rating", "model": "prediction"}
    stack_args = ", ".join(f"'{name}', {column}" for name, column in orderings.items())
    unpivoted = scored.where(F.col("prediction").isNotNull()).selectExpr(
        *USER_MOVIE_KEYS,
        "rating",
        f"stack({len(orderings)}, {stack_args}) AS (ordering, score)",
    )
    # Keep two rows even for k = 1, to identify users with at least two movies.
    ranked = top_k(
        unpivoted, [F.desc("score"), "movie_id"], max(k, 2), per=["user_id", "ordering"]
    )
    gain = F.when(F.col("rank_no") <= k, F.expr("rating / log2(rank_no + 1)"))
    dcg_aggs = [
        F.sum(F.when(F.col("ordering") == name, gain)).alias(name) for name in orderings
    ]
    return (
        ranked.groupBy("user_id")
        .agg(F.max("rank_no").alias("n_listed"), *dcg_aggs)
        .where(F.col("n_listed") >= 2)
        .selectExpr(
            "count(*) AS n_users",
            "avg(least(baseline / ideal, 1)) AS baseline_ndcg",
            "avg(least(model / ideal, 1)) AS model_ndcg",
        )
    )


def tune_factors(
    ratings: DataFrame,
    ranks: Sequence[int] = (5, 10),
    regularisations: Sequence[float] = (0.05, 0.1, 0.3),
    base: FactorSettings = FactorSettings(),
    parallel_fits: int = 3,
) -> DataFrame:
    """Run a grid search over rank and regularisation, and flag the best trial as ``is_best``.

    The 80% training split for the same seed is divided into training (70% of all ratings) and
    validation (10%). The test split is held out for the final evaluation.
    """
    bucketed = drop_null_ratings(ratings).select(
        *USER_MOVIE_KEYS, "rating", split_bucket(base.seed).alias("bucket")
    )
    bucketed = materialize(bucketed)
    train = bucketed.where(F.col("bucket") < 70)
    validation = with_baseline(train, bucketed.where(F.col("bucket").between(70, 79)))
    training_set = TrainingSet(train)

    def run_trial(params: tuple[int, float]) -> tuple:
        rank, regularisation = params
        model = training_set.fit(
            replace(base, rank=rank, regularisation=regularisation), parallel_fits
        )
        scored = model.predict(validation).where(F.col("prediction").isNotNull())
        metrics = scored.agg(F.count("*"), rmse("baseline"), rmse("prediction")).first()
        return rank, float(regularisation), *metrics

    spark = ratings.sparkSession
    trials = run_concurrently(
        spark, run_trial, itertools.product(ranks, regularisations), parallel_fits
    )
    best_trial = min(trials, key=lambda row: (row[-1] or 0.0, *row[:2]))
    return spark.createDataFrame(
        [(*row, row is best_trial) for row in trials], TRIAL_SCHEMA
    )
