"""Movie-movie and user-user cosine similarity over rating vectors.

Each vector entry is a user's mean rating of a movie, or 0 if they have not rated it. Rankings
compare similarities to six decimal places and break ties by id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamrank.functions.numbers import cosine_similarity, to_fixed_point
from roamrank.operators.cosine_join import SparseVectors
from roamrank.operators.cosine_search import approx_nearest_neighbours
from roamrank.operators.ratings import (
    RATING_COUNT_THRESHOLD,
    USER_MOVIE_KEYS,
    mean_rating,
    average_duplicate_ratings,
    drop_null_ratings,
)
from roamrank.scaling.joins import lookup_join
from roamrank.scaling.ranking import top_k
from roamrank.storage.scratch import materialize

TARGET_MOVIE_ID = 589


def compute_similarity_to_movie(
    ratings: DataFrame, target_id: int = TARGET_MOVIE_ID
) -> DataFrame:
    """Compute the cosine similarity of ``target_id`` to each other movie with a rater in common."""
    target_ratings = materialize(
        average_duplicate_ratings(
            ratings.where(F.col("movie_id") == target_id)
        ).selectExpr("user_id", "rating AS target_rating")
    )
    target_norm = target_ratings.selectExpr(
        "sqrt(sum(target_rating * target_rating))"
    ).scalar()
    similarity = F.least(F.col("dot") / (F.col("norm") * target_norm), F.lit(1.0))
    other_ratings = average_duplicate_ratings(
        ratings.where(F.col("movie_id") != target_id)
    )
    return (
        lookup_join(
            other_ratings, target_ratings, ["user_id"], "left", skewed_as=ratings
        )
        .groupBy("movie_id")
        .agg(
            F.count("target_rating").alias("n_shared"),
            F.expr("sum(rating * target_rating) AS dot"),
            F.expr("sqrt(sum(rating * rating)) AS norm"),
        )
        .where(F.col("n_shared") > 0)
        .select("movie_id", "n_shared", similarity.alias("similarity"))
    )


def rank_by_similarity(scores: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` catalog movies by ``similarity``, with their titles."""
    order_by = [to_fixed_point("similarity").desc(), "movie_id"]
    ranked = top_k(scores.join(movies, "movie_id"), order_by, k)
    return ranked.select("rank_no", "movie_id", "title", "similarity")


def compute_mean_vector_similarity(
    ratings: DataFrame, target_id: int = TARGET_MOVIE_ID
) -> DataFrame:
    """Compute the cosine similarity of each movie's mean rating to the target's first rating.

    Both vectors have one element, so positive ratings always give 1. This is the naive baseline
    for :func:`compute_similarity_to_movie`, which compares movies user by user.
    """
    target_ratings = drop_null_ratings(ratings).where(F.col("movie_id") == target_id)
    first_rating = target_ratings.agg(
        F.min(F.struct("user_id", "rated_epoch", "rating"))["rating"]
    )
    return (
        drop_null_ratings(ratings)
        .groupBy("movie_id")
        .agg(F.avg("rating").alias("mean_rating"))
        .withColumn("target_rating", first_rating.scalar())
        .where(F.col("target_rating").isNotNull())
        .withColumn(
            "similarity",
            cosine_similarity(F.array("mean_rating"), F.array("target_rating")),
        )
    )


def find_similar_movies(
    ratings: DataFrame, k: int = 10, more_than: int = RATING_COUNT_THRESHOLD
) -> DataFrame:
    """Find each movie's exact ``k`` nearest neighbours among movies with over ``more_than`` raters."""
    vectors = SparseVectors.of(
        average_duplicate_ratings(ratings), "movie_id", "user_id", "rating", more_than
    )
    return vectors.top_partners(k).selectExpr(
        "id AS movie_id",
        "rank_no",
        "partner AS similar_movie_id",
        "n_shared",
        "similarity",
    )


def find_approx_similar_users(
    ratings: DataFrame,
    k: int = 10,
    more_than: int = RATING_COUNT_THRESHOLD,
    seed: int = 42,
) -> DataFrame:
    """Find ``k`` approximate nearest neighbours per user, among users with over ``more_than`` movies.

    A popular movie links a fixed fraction of all users, so an exact search would be quadratic in
    the number of users. Neighbour selection is approximate; the reported similarities are exact.
    """
    vectors = SparseVectors.of(
        average_duplicate_ratings(ratings), "user_id", "movie_id", "rating", more_than
    )
    return approx_nearest_neighbours(vectors, k, seed=seed).selectExpr(
        "id AS user_id", "rank_no", "partner AS similar_user_id", "similarity"
    )


def predict_from_neighbours(
    train: DataFrame, test: DataFrame, k: int = 10
) -> DataFrame:
    """Predict each test rating from the ``k`` most similar movies that the user has rated.

    The prediction is the similarity-weighted mean of those ratings, falling back to the training
    mean if there are no neighbours.
    """
    vectors = SparseVectors.of(
        average_duplicate_ratings(train), "movie_id", "user_id", "rating"
    )
    test_pairs = materialize(average_duplicate_ratings(test))
    predictions = (
        vectors.top_partners_with_feature(
            test_pairs.selectExpr("movie_id", "user_id"), k
        )
        .groupBy(F.col("feature").alias("user_id"), F.col("id").alias("movie_id"))
        .agg(
            F.expr("int(count(*)) AS n_neighbours"),
            F.expr("sum(similarity * value) / sum(similarity) AS prediction"),
        )
    )
    return (
        test_pairs.join(predictions, list(USER_MOVIE_KEYS), "left")
        .fillna({"n_neighbours": 0})
        .withColumn("prediction", F.coalesce("prediction", mean_rating(train).scalar()))
    )
