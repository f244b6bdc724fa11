"""Streaming leaderboards and feeds over ratings. Late-arriving ratings are never dropped as late."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roamrank.operators import genres, products
from roamrank.operators.ratings import (
    RATING_COUNT_THRESHOLD,
    USER_MOVIE_KEYS,
    pooled_mean,
    drop_null_ratings,
)
from roamrank.scaling.joins import lookup_join
from roamrank.storage.scratch import materialize
from roamrank.storage.table import VersionedTable
from roamrank.streaming.runtime import get_result_table, start

# Day numbers wrap after a century, so invalid timestamps cannot create unbounded partitions.
DAY_NUMBER_EXPR = "pmod(rated_epoch div 86400, 36525)"


def genre_leaderboard(
    ratings: DataFrame,
    movies: DataFrame,
    output: str,
    genre_names: Sequence[str] = genres.REPORT_GENRES,
    more_than: int = RATING_COUNT_THRESHOLD,
    k: int = 10,
    every: str | None = None,
) -> StreamingQuery:
    """Publish each genre's top ``k`` movies after every batch, counting only current ratings.

    The latest rating per user and movie is upserted into a history table, and its delta is applied
    to the movie's totals. Only changed rows are written, and movies are ranked from the totals.
    """
    spark = ratings.sparkSession
    history = VersionedTable(spark, f"{output}/history", key=USER_MOVIE_KEYS)
    totals = VersionedTable(spark, f"{output}/totals", key=["movie_id"])

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        changes = materialize(_get_changed_ratings(batch_df, history))
        deltas = changes.selectExpr(
            "movie_id",
            "if(old IS NULL, 1L, 0L) AS num_ratings",
            "new.rating - coalesce(old.rating, 0) AS rating_sum",
        )
        # Write history last, so a failure between the writes yields the same deltas on replay.
        totals.merge(_aggregate_by_movie(deltas), _aggregate_by_movie, batch_id)
        history.append(
            changes.select(*USER_MOVIE_KEYS, "new.rating", "new.rated_epoch"), batch_id
        )
        stats = genres.stats_from_totals(totals.read(), movies, genre_names, more_than)
        get_result_table(spark, output).replace(
            genres.rank_movies_by_genre(stats, ["best"], k).drop("section")
        )

    return start(drop_null_ratings(ratings), output, apply_batch, every)


def _get_changed_ratings(batch_df: DataFrame, history: VersionedTable) -> DataFrame:
    """Return the user-movie pairs with no ``old`` rating or a ``new`` one that supersedes it."""

    def get_latest(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy(*USER_MOVIE_KEYS).agg(
            F.max(F.struct("rated_epoch", "rating")).alias(alias)
        )

    joined = get_latest(batch_df, "new").join(
        get_latest(history.read_near(batch_df), "old"), [*USER_MOVIE_KEYS], "left"
    )
    return joined.where("old IS NULL OR new > old")


def _aggregate_by_movie(totals: DataFrame) -> DataFrame:
    return totals.groupBy("movie_id").agg(
        F.sum("num_ratings").alias("num_ratings"),
        F.sum("rating_sum").alias("rating_sum"),
        pooled_mean().alias("average_rating"),
    )


def low_rating_feed(
    ratings: DataFrame,
    catalog: DataFrame,
    output: str,
    below: float = products.LOW_RATING_THRESHOLD,
    every: str | None = None,
    days_per_partition: int = 28,
) -> StreamingQuery:
    """Append each distinct low product rating, with its title, to a feed exactly once.

    Each batch is deduplicated against the feed's matching date partitions, with no separate state.
    For a feed that receives millions of rows a day, set ``days_per_partition=1`` on the first run.
    """
    titles = materialize(products.get_product_titles(catalog))
    feed = get_result_table(
        ratings.sparkSession, output, f"{DAY_NUMBER_EXPR} div {days_per_partition}"
    )

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        feed.append(
            lookup_join(feed.unseen(batch_df), titles, ["product_id"], "left"), batch_id
        )

    return start(
        products.filter_low_ratings(ratings, below), output, apply_batch, every
    )
