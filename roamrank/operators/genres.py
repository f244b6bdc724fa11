"""Movie and rating statistics by genre. A rating counts once in every genre of its movie."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roamrank.functions.times import utc_year
from roamrank.operators.ratings import (
    RATING_COUNT_THRESHOLD,
    pooled_mean,
    aggregate_ratings,
)
from roamrank.scaling.joins import lookup_join
from roamrank.scaling.ranking import top_k

REPORT_GENRES = ("Drama", "Comedy", "Musical")
# Maps each ranking name to its ascending sort expression.
RANKINGS = {
    "most_rated": "-num_ratings",
    "least_rated": "num_ratings",
    "best": "-average_rating",
    "worst": "average_rating",
}
# HyperLogLog sketches with 2 ** 14 registers give distinct counts with a standard error under 1%.
HLL_LG_CONFIG_K = 14


def explode_genres(movies: DataFrame, genres: Sequence[str] | None = None) -> DataFrame:
    """Return one row per movie and distinct non-empty genre, optionally filtered to ``genres``.

    Genres are separated by ``|`` and compared exactly, so case and spaces matter.
    """
    genre_array = F.array_distinct(F.array_remove(F.split("genres", r"\|"), ""))
    movie_genres = movies.select(
        "movie_id", "title", F.explode(genre_array).alias("genre")
    )
    return (
        movie_genres
        if genres is None
        else movie_genres.where(F.col("genre").isin(*genres))
    )


def genre_counts(movies: DataFrame, genres: Sequence[str] = REPORT_GENRES) -> DataFrame:
    """Rank the given genres by movie count, including unrated movies."""
    counts = (
        explode_genres(movies, genres)
        .groupBy("genre")
        .agg(F.count("*").alias("n_movies"))
    )
    ranked = top_k(counts, [F.desc("n_movies"), "genre"], len(genres))
    return ranked.select("genre", "rank_no", "n_movies")


def genre_ratings(
    ratings: DataFrame, movies: DataFrame, genres: Sequence[str] | None = REPORT_GENRES
) -> DataFrame:
    """Return every row of ``ratings`` once for each selected genre of its movie."""
    projected = ratings.select("movie_id", "user_id", "rating")
    joined = lookup_join(projected, explode_genres(movies, genres), ["movie_id"])
    return joined.select("genre", "movie_id", "title", "user_id", "rating")


def stats_from_totals(
    totals: DataFrame, movies: DataFrame, genres: Sequence[str] | None, more_than: int
) -> DataFrame:
    """Build :func:`movie_stats` from precomputed ``num_ratings`` and ``average_rating``."""
    return (
        totals.where(F.col("num_ratings") > more_than)
        .join(explode_genres(movies, genres), "movie_id")
        .select("genre", "movie_id", "title", "average_rating", "num_ratings")
    )


def movie_stats(
    ratings: DataFrame,
    movies: DataFrame,
    genres: Sequence[str] | None = None,
    more_than: int = RATING_COUNT_THRESHOLD,
) -> DataFrame:
    """Return the rating mean and count per genre and movie, for counts above ``more_than``."""
    return stats_from_totals(
        aggregate_ratings(ratings, ["movie_id"]), movies, genres, more_than
    )


def rank_movies_by_genre(
    stats: DataFrame, sections: Sequence[str] = (*RANKINGS,), k: int = 10
) -> DataFrame:
    """Return the top ``k`` movies per genre for each of the selected ``RANKINGS``, in one pass."""
    stack_args = ", ".join(
        f"'{section}', double({RANKINGS[section]})" for section in sections
    )
    unpivoted = stats.selectExpr(
        "*", f"stack({len(sections)}, {stack_args}) AS (section, sort_key)"
    )
    return top_k(
        unpivoted, ["sort_key", "movie_id"], k, per=["section", "genre"]
    ).select(
        "section",
        "genre",
        "rank_no",
        "movie_id",
        "title",
        "num_ratings",
        "average_rating",
    )


def rating_trend(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return rating and movie counts, mean rating and prior-year mean per genre and UTC year."""
    yearly = aggregate_ratings(
        ratings, ["movie_id", utc_year("rated_epoch").alias("rating_year")]
    )
    prior_year_window = (
        Window.partitionBy("genre").orderBy("rating_year").rangeBetween(-1, -1)
    )
    return (
        yearly.join(explode_genres(movies), "movie_id")
        .groupBy("genre", "rating_year")
        .agg(
            F.sum("num_ratings").alias("num_ratings"),
            F.count("*").alias("n_movies"),
            pooled_mean().alias("average_rating"),
        )
        .withColumn("previous_average", F.max("average_rating").over(prior_year_window))
    )


def approx_audience(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Estimate the distinct users who rate each genre, per UTC year and for ``all`` years.

    User ids are pre-aggregated into one HLL sketch per movie and year, so the genre join does not
    process individual ids.
    """
    period = utc_year("rated_epoch").cast("string").alias("year")
    user_sketch = F.hll_sketch_agg("user_id", HLL_LG_CONFIG_K).alias("users")
    merge_aggs = [
        F.sum("num_ratings").alias("num_ratings"),
        F.hll_union_agg("users").alias("users"),
    ]
    return (
        aggregate_ratings(ratings, ["movie_id", period], user_sketch)
        .join(explode_genres(movies), "movie_id")
        .groupBy("genre", "year")
        .agg(*merge_aggs)
        .withColumn("rating_period", F.explode(F.array("year", F.lit("all"))))
        .groupBy("genre", "rating_period")
        .agg(*merge_aggs)
        .withColumn("n_users", F.hll_sketch_estimate("users"))
        .drop("users")
    )
