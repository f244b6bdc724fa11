"""Shared operations on rating tables: means, totals and the train/test split."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamrank.storage.scratch import materialize

USER_MOVIE_KEYS = ("user_id", "movie_id")
# A mean is only considered reliable when based on more than this many ratings.
RATING_COUNT_THRESHOLD = 10


def drop_null_ratings(ratings: DataFrame) -> DataFrame:
    """Drop rows with a null rating."""
    return ratings.where(F.col("rating").isNotNull())


def mean_rating(ratings: DataFrame) -> DataFrame:
    """Return a single row with the global mean rating, which is null if there are no ratings."""
    return ratings.agg(F.avg("rating").alias("mean_rating"))


def aggregate_ratings(
    ratings: DataFrame, keys: Sequence[Column | str], *extra_aggs: Column
) -> DataFrame:
    """Compute ``num_ratings``, ``rating_sum`` and ``average_rating`` per key.

    Reports roll these up after joining a catalog, so a heavily rated item is one row in the join.
    """
    total_aggs = [
        F.count("*").alias("num_ratings"),
        F.sum("rating").alias("rating_sum"),
    ]
    mean = F.col("rating_sum") / F.col("num_ratings")
    return (
        drop_null_ratings(ratings)
        .groupBy(*keys)
        .agg(*total_aggs, *extra_aggs)
        .withColumn("average_rating", mean)
    )


def pooled_mean() -> Column:
    """Return an aggregate expression for the mean rating over pre-aggregated sums and counts."""
    return F.try_divide(F.sum("rating_sum"), F.sum("num_ratings"))


def average_duplicate_ratings(ratings: DataFrame) -> DataFrame:
    """Deduplicate to one ``rating`` per user and movie by averaging."""
    return (
        drop_null_ratings(ratings)
        .groupBy(*USER_MOVIE_KEYS)
        .agg(F.avg("rating").alias("rating"))
    )


def split_bucket(seed: int, pair: Sequence[str] = USER_MOVIE_KEYS) -> Column:
    """Hash the seed, user and item into a deterministic bucket from 0 to 99.

    The bucket is the first 32 bits of the MD5 of ``seed:user:item``, modulo 100, so other systems
    can reproduce the split and duplicate ratings cannot leak between train and test.
    """
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), *pair))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 100


def with_split_label(
    ratings: DataFrame,
    seed: int = 42,
    train_share: float = 0.8,
    pair: Sequence[str] = USER_MOVIE_KEYS,
) -> DataFrame:
    """The rated rows with their ``subset``, ``train`` or ``test``. Shares go by whole percents."""
    train_percent = round(train_share * 100)
    if not (
        0 <= train_percent <= 100 and math.isclose(train_percent, train_share * 100)
    ):
        raise ValueError(
            f"the training share must be a whole percent up to 1, not {train_share}"
        )
    is_train = split_bucket(seed, pair) < train_percent
    return drop_null_ratings(ratings).withColumn(
        "subset", F.when(is_train, "train").otherwise("test")
    )


def split_train_test(
    ratings: DataFrame,
    seed: int = 42,
    train_share: float = 0.8,
    pair: Sequence[str] = USER_MOVIE_KEYS,
) -> tuple[DataFrame, DataFrame]:
    """Return train and test sets of user, item and rating, materialized so hashing runs once."""
    labelled = materialize(
        with_split_label(ratings.select(*pair, "rating"), seed, train_share, pair)
    )
    train, test = (
        labelled.where(F.col("subset") == name) for name in ("train", "test")
    )
    return train.drop("subset"), test.drop("subset")
