"""Cosine similarity queries for movies and users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roamrank.operators import similarity
from roamrank.operators.ratings import split_train_test
from roamrank.sources.readers import read_table


def movie_similarity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating-vector cosine similarity between movie 589 and each co-rated movie."""
    return similarity.compute_similarity_to_movie(
        read_table(spark, data_dir, "movie_ratings")
    )


def mean_vector_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cosine similarity between each movie's mean rating and movie 589's first rating."""
    return similarity.compute_mean_vector_similarity(
        read_table(spark, data_dir, "movie_ratings")
    )


def similar_movies_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten most similar movies for each movie with more than ten raters."""
    return similarity.find_similar_movies(read_table(spark, data_dir, "movie_ratings"))


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top ten similar users for each user who rated more than ten movies."""
    return similarity.find_approx_similar_users(
        read_table(spark, data_dir, "movie_ratings")
    )


def neighbour_rating_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict held-out ratings from the user's ratings of the ten most similar movies."""
    train, test = split_train_test(read_table(spark, data_dir, "movie_ratings"))
    return similarity.predict_from_neighbours(train, test)
