"""Movie genre queries. The selected genres are Drama, Comedy and Musical."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roamrank.operators import genres, recommendations
from roamrank.sources.readers import read_table, read_tables


def _read_ratings_and_movies(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "movie_ratings", "movies")


def _build_ranking_section(
    spark: SparkSession, data_dir: str, section: str
) -> DataFrame:
    stats_df = genres.movie_stats(*_read_ratings_and_movies(spark, data_dir))
    return genres.rank_movies_by_genre(stats_df, [section]).drop("section")


def movie_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per movie and genre."""
    return genres.explode_genres(read_table(spark, data_dir, "movies"))


def selected_movie_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per movie and selected genre."""
    return genres.explode_genres(
        read_table(spark, data_dir, "movies"), genres.REPORT_GENRES
    )


def genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the selected genres by movie count."""
    return genres.genre_counts(read_table(spark, data_dir, "movies"))


def genre_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per rating and selected genre of the rated movie."""
    return genres.genre_ratings(*_read_ratings_and_movies(spark, data_dir))


def genre_movie_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating mean and count per genre and movie, for movies with over ten ratings."""
    return genres.movie_stats(*_read_ratings_and_movies(spark, data_dir))


def genre_most_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten movies with the most ratings per genre."""
    return _build_ranking_section(spark, data_dir, "most_rated")


def genre_least_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bottom ten movies per genre by rating count, among those with over ten ratings."""
    return _build_ranking_section(spark, data_dir, "least_rated")


def genre_best_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten movies per genre by mean rating, among those with over ten ratings."""
    return _build_ranking_section(spark, data_dir, "best")


def genre_worst_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bottom ten movies per genre by mean rating, among those with over ten ratings."""
    return _build_ranking_section(spark, data_dir, "worst")


def genre_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-over-year trend in rating count and mean rating per genre."""
    return genres.rating_trend(*_read_ratings_and_movies(spark, data_dir))


def approx_genre_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users who rated each genre, per year and overall."""
    return genres.approx_audience(*_read_ratings_and_movies(spark, data_dir))


def best_unseen_in_favourite_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top ten movies each user has not rated in their most-rated genre."""
    return recommendations.recommend_by_favourite_genre(
        *_read_ratings_and_movies(spark, data_dir)
    )
