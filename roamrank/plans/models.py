"""Queries that train and evaluate rating models. The train/test split is 80/20 with seed 42."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roamrank.jobs import models
from roamrank.operators import evaluation, offsets
from roamrank.operators.factors import FactorModel, fit_factors
from roamrank.operators.ratings import split_train_test, with_split_label
from roamrank.sources.readers import read_table, read_tables
from roamrank.storage.scratch import allocate_scratch_folder


def _read_train_test(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return split_train_test(read_table(spark, data_dir, "movie_ratings"))


def _split_and_fit_model(
    spark: SparkSession, data_dir: str
) -> tuple[FactorModel, DataFrame, DataFrame]:
    train_df, test_df = _read_train_test(spark, data_dir)
    return fit_factors(train_df), train_df, test_df


def ratings_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each movie rating as train or test."""
    return with_split_label(read_table(spark, data_dir, "movie_ratings"))


def mean_baseline_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the training mean for every movie rating in the test set."""
    baseline_df = evaluation.with_baseline(*_read_train_test(spark, data_dir))
    return baseline_df.withColumnRenamed("baseline", "prediction")


def baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RMSE of the training-mean baseline on the test set."""
    return evaluation.baseline_error(*_read_train_test(spark, data_dir))


def factor_model_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict test ratings with the factor model, dropping cold-start users and movies."""
    model, _, test_df = _split_and_fit_model(spark, data_dir)
    return model.predict(test_df).dropna(subset=["prediction"])


def recommender_error_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the factor model's coverage and improvement over the mean baseline per genre."""
    movies_df = read_table(spark, data_dir, "movies")
    return evaluation.error_by_genre(*_split_and_fit_model(spark, data_dir), movies_df)


def recommender_ranking_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the NDCG of the factor model and a movie-mean baseline on users' test ratings."""
    return evaluation.evaluate_ndcg(*_split_and_fit_model(spark, data_dir))


def factor_model_export(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Train the factor model on all ratings, save it, and return the saved factors."""
    ratings_df = read_table(spark, data_dir, "movie_ratings")
    return models.export_model(ratings_df, output or allocate_scratch_folder(spark))


def factor_model_tuning(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Tune the factor model's rank and regularisation on a validation set; save the best values."""
    ratings_df = read_table(spark, data_dir, "movie_ratings")
    return models.tune_model(ratings_df, output or allocate_scratch_folder(spark))


def factor_recommendations(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Write each user's top ten unrated movies, ranked by factor model score."""
    ratings_df, movies_df = read_tables(spark, data_dir, "movie_ratings", "movies")
    return models.recommend_movies(
        ratings_df, movies_df, output or allocate_scratch_folder(spark)
    )


def bias_adjusted_movie_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean movie ratings, adjusted for user bias and regularised for small samples."""
    return offsets.compute_adjusted_movie_ratings(
        read_table(spark, data_dir, "movie_ratings")
    )


def product_rating_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict test ratings from bias terms, including for cold-start reviewers and products."""
    ratings_df = read_table(spark, data_dir, "product_ratings")
    valid_df = ratings_df.where("reviewer_id != '' AND product_id != ''")
    return offsets.predict_product_ratings(
        *split_train_test(valid_df, pair=offsets.PRODUCT_RATING_KEY)
    )
