"""Top-k recommendations of movies that a user has not rated yet."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamrank.functions.numbers import norm
from roamrank.operators.factors import FactorModel
from roamrank.operators.genres import explode_genres, movie_stats
from roamrank.operators.kernels import top_k_unseen_movies
from roamrank.operators.ratings import (
    RATING_COUNT_THRESHOLD,
    USER_MOVIE_KEYS,
    drop_null_ratings,
    aggregate_ratings,
)
from roamrank.scaling.joins import KeySalter, lookup_join, repartition_for_fanout
from roamrank.scaling.ordered import explode_sequence, with_position
from roamrank.scaling.ranking import top_k
from roamrank.storage.scratch import materialize

MOVIES_PER_SHELF = 4_096
USERS_PER_TILE = 8_192
N_NORM_BUCKETS = 1_024


def recommend_by_favourite_genre(
    ratings: DataFrame,
    movies: DataFrame,
    k: int = 10,
    more_than: int = RATING_COUNT_THRESHOLD,
) -> DataFrame:
    """Recommend the ``k`` best-rated unseen movies from each user's most frequently rated genre.

    If a user has seen ``s`` of a genre's ranked movies, their recommendations are in its top
    ``k + s``. Only those ranks are looked up, so the cost scales with the number of ratings rather
    than the cross product of users and movies.
    """
    genre_rankings = materialize(
        with_position(
            movie_stats(ratings, movies, more_than=more_than).drop(
                "title", "num_ratings"
            ),
            [F.desc("average_rating"), "movie_id"],
            per=["genre"],
        ).selectExpr("genre", "movie_id", "average_rating", "position + 1 AS place")
    )
    movie_genres = explode_genres(movies).join(
        genre_rankings, ["genre", "movie_id"], "left"
    )
    movie_genres = materialize(movie_genres.select("movie_id", "genre", "place"))
    seen = materialize(drop_null_ratings(ratings).select(*USER_MOVIE_KEYS).distinct())
    seen = lookup_join(seen, movie_genres, ["movie_id"])
    user_genre_counts = seen.groupBy("user_id", "genre").agg(
        F.count("*").alias("n_movies"), F.count("place").alias("n_charted")
    )
    favourite_genres = top_k(
        user_genre_counts, [F.desc("n_movies"), "genre"], 1, per=["user_id"]
    )
    candidate_ranks = explode_sequence(
        favourite_genres.drop("rank_no"), F.col("n_charted") + k, "place"
    )
    unseen = candidate_ranks.join(seen, ["user_id", "genre", "place"], "left_anti")
    recommendations = top_k(unseen, ["place"], k, per=["user_id"])
    return lookup_join(recommendations, genre_rankings, ["genre", "place"]).select(
        "user_id", "rank_no", "genre", "movie_id", "average_rating"
    )


def recommend_by_factors(
    model: FactorModel,
    ratings: DataFrame,
    movies: DataFrame,
    k: int = 10,
    more_than: int = RATING_COUNT_THRESHOLD,
) -> DataFrame:
    """Return each user's ``k`` top-scoring unseen catalog movies with over ``more_than`` ratings.

    Results are exact, although most movies are pruned without being scored. Movies are sorted by
    descending factor norm and split into blocks (the ``shelf`` column). A score cannot exceed the
    product of the user and movie norms, so a user's ``k``-th score in the first block bounds how
    many more blocks must be searched.
    """
    eligible_movies = aggregate_ratings(ratings, ["movie_id"]).where(
        F.col("num_ratings") > more_than
    )
    candidates = (
        model.movies.join(eligible_movies, "movie_id", "left_semi")
        .join(movies.select("movie_id", "title"), "movie_id")
        .withColumn("length", norm("factors"))
    )
    movie_blocks = materialize(
        with_position(candidates, [F.desc("length"), "movie_id"]).withColumn(
            "shelf", F.expr(f"position div {MOVIES_PER_SHELF}")
        )
    )
    rated_pairs = drop_null_ratings(ratings).select(*USER_MOVIE_KEYS)
    # Materialize, or the planner would turn a join on a constant key into a nested loop join.
    first_block_users = materialize(model.users.selectExpr("*", "0L AS shelf"))
    scores = materialize(
        _score_movie_blocks(
            first_block_users, movie_blocks.where("shelf = 0"), rated_pairs, k
        )
    )

    by_norm_bucket = movie_blocks.where("shelf > 0").groupBy(
        _norm_bucket(F.col("length"))
    )
    last_block_by_bucket = dict(by_norm_bucket.agg(F.max("shelf")).collect())
    if last_block_by_bucket:
        pending_users = _compute_search_depths(
            model.users, scores, last_block_by_bucket, k
        )
        user_block_pairs = explode_sequence(
            pending_users, F.col("depth"), "shelf"
        ).drop("depth")
        pending_rated_pairs = lookup_join(
            rated_pairs, pending_users.select("user_id"), ["user_id"]
        )
        extra_scores = _score_movie_blocks(
            user_block_pairs, movie_blocks.where("shelf > 0"), pending_rated_pairs, k
        )
        scores = scores.union(materialize(extra_scores))

    recommendations = top_k(scores, [F.desc("score"), "movie_id"], k, per=["user_id"])
    with_titles = lookup_join(
        recommendations, movie_blocks.select("movie_id", "title"), ["movie_id"]
    )
    return with_titles.select("user_id", "rank_no", "movie_id", "title", "score")


def _norm_bucket(length: Column) -> Column:
    """Map a norm to one of ``N_NORM_BUCKETS`` log-scale buckets, about 1% wide, largest first."""
    bucket = (
        F.floor(-64 * F.log2(F.greatest(length, F.lit(1e-9)))) + N_NORM_BUCKETS // 2
    )
    return F.least(F.greatest(bucket, F.lit(0)), F.lit(N_NORM_BUCKETS - 1)).cast("int")


def _compute_search_depths(
    users: DataFrame, scores: DataFrame, last_block_by_bucket: dict[int, int], k: int
) -> DataFrame:
    """Return users whose top ``k`` could still change, with their search ``depth`` in blocks."""
    score_thresholds = scores.groupBy("user_id").agg(
        F.expr(f"if(count(*) = {k}, min(score), 0) AS to_beat")
    )
    min_movie_norm = F.coalesce(
        F.try_divide("to_beat", norm("factors")), F.lit(0.0)
    ) * (1 - 1e-9)
    bucket_depths = accumulate(
        (last_block_by_bucket.get(bucket, 0) for bucket in range(N_NORM_BUCKETS)), max
    )
    depth = F.expr(f"array({', '.join(f'{block}L' for block in bucket_depths)})")[
        _norm_bucket(min_movie_norm)
    ]
    users_with_depth = users.join(score_thresholds, "user_id", "left").withColumn(
        "depth", depth
    )
    return materialize(
        users_with_depth.where("depth > 0").select("user_id", "factors", "depth")
    )


def _score_movie_blocks(
    user_block_pairs: DataFrame, movie_blocks: DataFrame, rated_pairs: DataFrame, k: int
) -> DataFrame:
    """Return the top ``k`` movies per user and block, scored in tiles, excluding ``rated_pairs``."""
    seen = (
        lookup_join(rated_pairs, movie_blocks.select("movie_id", "shelf"), ["movie_id"])
        .groupBy("user_id", "shelf")
        .agg(F.collect_set("movie_id").alias("seen"))
    )
    salter = KeySalter.of(user_block_pairs, ["shelf"], USERS_PER_TILE, "tile")
    users = salter.deal(user_block_pairs).join(seen, ["user_id", "shelf"], "left")
    movies = salter.copy(movie_blocks.select("shelf", "movie_id", "factors"))
    users, movies = (
        repartition_for_fanout(df, *salter.keys).groupBy(*salter.keys)
        for df in (users, movies)
    )
    return users.cogroup(movies).applyInArrow(
        lambda left, right: top_k_unseen_movies(left, right, k),
        "user_id bigint, movie_id bigint, score double",
    )
