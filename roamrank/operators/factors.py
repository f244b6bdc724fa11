"""Collaborative filtering by non-negative alternating least squares (ALS), with 64-bit ids."""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamrank.operators.kernels import fit_block, solve_non_negative
from roamrank.operators.ratings import USER_MOVIE_KEYS, drop_null_ratings
from roamrank.scaling.joins import KeySalter, lookup_join
from roamrank.scaling.ordered import with_position
from roamrank.storage.scratch import get_checkpoint_folder, materialize

ENTITY_KINDS = ("user", "movie")
INT_MIN, INT_MAX = -(2**31), 2**31 - 1
# Blocks with fewer ratings than this do not justify the overhead of a separate task.
RATINGS_PER_BLOCK = 20_000
# Upper bounds on the average block size. A rating takes 12 bytes in training and 28 in fold-in.
MAX_TRAINING_RATINGS_PER_BLOCK = 16_000_000
MAX_FOLD_IN_RATINGS_PER_BLOCK = 8_000_000
# Above roughly this many ratings, a key's normal equations are summed across multiple tasks.
MAX_FOLDED_PER_KEY = 500_000


@dataclass(frozen=True)
class FactorSettings:
    """ALS hyperparameters. ``regularisation`` is per rating, so it need not vary with data size."""

    rank: int = 10
    iterations: int = 10
    regularisation: float = 0.1
    seed: int = 42


class RatingSummary(NamedTuple):
    """The number of ratings, and their mean if there are any."""

    size: int
    mean: float | None


@dataclass(frozen=True)
class FactorModel:
    """Latent factors for ``users`` (``user_id, factors``) and ``movies`` (``movie_id, factors``).

    ``trained_on`` summarises the training ratings. It is set for fitted models, not loaded ones.
    """

    settings: FactorSettings
    users: DataFrame
    movies: DataFrame
    trained_on: RatingSummary | None = None

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add the unclipped ``prediction``, which is null for an unseen user or movie."""
        scored = pairs
        for kind, key, factors in zip(
            ENTITY_KINDS, USER_MOVIE_KEYS, (self.users, self.movies)
        ):
            scored = lookup_join(
                scored, factors.toDF(key, f"_{kind}"), [key], "left", skewed_as=pairs
            )
        dot_product = " + ".join(
            f"_user[{i}] * _movie[{i}]" for i in range(self.settings.rank)
        )
        return scored.select(*pairs.columns, F.expr(dot_product).alias("prediction"))

    def as_table(self, ratings: DataFrame) -> DataFrame:
        """Return ``kind, entity_id, num_ratings, factors``, counting the training ``ratings``."""
        users, movies = (
            factors.join(
                drop_null_ratings(ratings).groupBy(key).count(), key
            ).selectExpr(
                f"'{kind}' AS kind",
                f"{key} AS entity_id",
                "count AS num_ratings",
                "factors",
            )
            for kind, key, factors in zip(
                ENTITY_KINDS, USER_MOVIE_KEYS, (self.users, self.movies)
            )
        )
        return users.union(movies)

    @classmethod
    def from_table(cls, table: DataFrame, settings: FactorSettings) -> FactorModel:
        users, movies = (
            table.where(F.col("kind") == kind).selectExpr(
                f"entity_id AS {key}", "factors"
            )
            for kind, key in zip(ENTITY_KINDS, USER_MOVIE_KEYS)
        )
        return cls(settings, users, movies)


def _block_count(
    spark: SparkSession, n_ratings: int, max_size: int, parallel_jobs: int = 1
) -> int:
    """Choose up to one block per core of a job, or more to keep blocks within ``max_size`` ratings.

    Factors are replicated to every block that needs them, so each extra block adds to the shuffle.
    """
    cores = spark.sparkContext.defaultParallelism / parallel_jobs
    return math.ceil(
        max(min(n_ratings / RATINGS_PER_BLOCK, cores), n_ratings / max_size, 1)
    )


class TrainingSet:
    """Ratings prepared once for any number of fits.

    MLlib requires 32-bit ids, so columns with larger ids are reindexed; hashes could collide.
    """

    def __init__(self, ratings: DataFrame):
        valid_ratings = self._rows = drop_null_ratings(ratings).select(
            *USER_MOVIE_KEYS, "rating"
        )
        overflow_aggs = [
            F.bool_or(~F.col(key).between(INT_MIN, INT_MAX)) for key in USER_MOVIE_KEYS
        ]
        self.size, mean, *overflow_flags = valid_ratings.agg(
            F.count("*"), F.avg("rating"), *overflow_aggs
        ).first()
        self._summary = RatingSummary(self.size, mean)
        self._numbers: dict[str, DataFrame] = {}
        for key in itertools.compress(USER_MOVIE_KEYS, overflow_flags):
            ids = with_position(valid_ratings.select(key).distinct(), [key])
            self._numbers[key] = materialize(
                ids.selectExpr(key, f"position + {INT_MIN} AS id")
            )
            reindexed = lookup_join(
                self._rows, self._numbers[key], [key], skewed_as=valid_ratings
            )
            self._rows = reindexed.withColumn(key, F.col("id")).drop("id")

    def fit(self, settings: FactorSettings, parallel_fits: int = 1) -> FactorModel:
        """Fit one model. Concurrent fits share the cores, so each uses fewer movie blocks.

        User blocks determine the random initialisation, so they do not depend on ``parallel_fits``.
        """
        if self.size == 0:
            null_factors = F.lit(None).cast("array<double>").alias("factors")
            entity_factors = (
                self._rows.select(key, null_factors) for key in USER_MOVIE_KEYS
            )
            return FactorModel(settings, *entity_factors, self._summary)
        spark = self._rows.sparkSession
        # MLlib truncates lineage only if the session has a checkpoint directory.
        get_checkpoint_folder(spark)
        als_model = ALS(
            userCol="user_id",
            itemCol="movie_id",
            nonnegative=True,
            rank=settings.rank,
            maxIter=settings.iterations,
            regParam=settings.regularisation,
            seed=settings.seed,
            numUserBlocks=_block_count(
                spark, self.size, MAX_TRAINING_RATINGS_PER_BLOCK
            ),
            numItemBlocks=_block_count(
                spark, self.size, MAX_TRAINING_RATINGS_PER_BLOCK, parallel_fits
            ),
        ).fit(self._rows)
        entity_factors = zip(
            USER_MOVIE_KEYS, (als_model.userFactors, als_model.itemFactors)
        )
        return FactorModel(
            settings,
            *(self._under_own_ids(*pair) for pair in entity_factors),
            self._summary,
        )

    def _under_own_ids(self, key: str, factors: DataFrame) -> DataFrame:
        if key in self._numbers:
            factors = factors.join(self._numbers[key], "id").select(key, "features")
        cast_exprs = [
            f"bigint({key}) AS {key}",
            "CAST(factors AS ARRAY<DOUBLE>) AS factors",
        ]
        return materialize(factors.toDF(key, "factors").selectExpr(*cast_exprs))


def fit_factors(
    ratings: DataFrame, settings: FactorSettings = FactorSettings()
) -> FactorModel:
    """Fit a model to all non-null ratings, including duplicates."""
    return TrainingSet(ratings).fit(settings)


def fold_in(
    ratings: DataFrame, key: str, fixed_factors: DataFrame, settings: FactorSettings
) -> DataFrame:
    """Fit ``factors`` for each ``key`` independently, given the other entity's ``fixed_factors``.

    This is half an ALS iteration. Keys are fitted in blocks, and each block receives the fixed
    factors it needs once. The normal equations of hot keys are summed in parallel.
    """
    valid_ratings = drop_null_ratings(ratings).select(*USER_MOVIE_KEYS, "rating")
    hot_keys = KeySalter.of(valid_ratings, [key], MAX_FOLDED_PER_KEY, "_salt").hot
    if hot_keys is None:
        return _fold_in_blocks(valid_ratings, key, fixed_factors, settings)
    hot_ratings = lookup_join(
        valid_ratings.join(hot_keys, key, "left_semi"),
        fixed_factors,
        fixed_factors.columns[:1],
    )
    hot_equations = sum_normal_equations(
        normal_equation_terms(hot_ratings, key, settings.rank), key, settings.rank
    )
    non_hot_factors = _fold_in_blocks(
        valid_ratings.join(hot_keys, key, "left_anti"), key, fixed_factors, settings
    )
    return non_hot_factors.union(solve_normal_equations(hot_equations, key, settings))


def _fold_in_blocks(
    ratings: DataFrame, key: str, fixed_factors: DataFrame, settings: FactorSettings
) -> DataFrame:
    other_id = f"bigint({fixed_factors.columns[0]}) AS other"
    regularisation = settings.regularisation
    n_blocks = _block_count(
        ratings.sparkSession, ratings.count(), MAX_FOLD_IN_RATINGS_PER_BLOCK
    )
    block_id = f"int(pmod(xxhash64({key}), {n_blocks})) AS block"
    block_ratings = ratings.selectExpr(
        block_id, f"bigint({key}) AS id", other_id, "double(rating) AS rating"
    )
    required_ids = ratings.selectExpr(block_id, other_id).distinct()
    block_factors = required_ids.join(
        fixed_factors.selectExpr(other_id, "factors"), "other"
    )
    grouped_ratings, grouped_factors = (
        df.repartitionById(n_blocks, "block").groupBy("block")
        for df in (block_ratings, block_factors)
    )
    fitted = grouped_ratings.cogroup(grouped_factors).applyInArrow(
        lambda rating_table, factor_table: fit_block(
            rating_table, factor_table, regularisation
        ),
        "id bigint, num_ratings bigint, factors array<double>",
    )
    return fitted.withColumnRenamed("id", key)


def normal_equation_terms(
    ratings: DataFrame, key: str, rank: int, sign: int = 1
) -> DataFrame:
    """Compute the contribution of each ``rating`` to the normal equations of its ``key``.

    ``ratings`` must include the other entity's ``factors``. There is one ``equation`` per ``axis``,
    with its rating count ``n``. A ``sign`` of -1 negates the terms to retract a rating.
    """
    terms = [*[f"factors[{axis}]" for axis in range(rank)], "rating"]
    equation = ", ".join(f"{sign} * factor * {term}" for term in terms)
    by_axis = ratings.select("*", F.posexplode("factors").alias("axis", "factor"))
    return by_axis.selectExpr(
        key, "axis", f"{sign}L AS n", f"array({equation}) AS equation"
    )


def sum_normal_equations(terms: DataFrame, key: str, rank: int) -> DataFrame:
    """Sum :func:`normal_equation_terms`, or earlier partial sums, per ``key`` and ``axis``."""
    sums = F.array(*[F.expr(f"sum(equation[{i}])") for i in range(rank + 1)])
    return terms.groupBy(key, "axis").agg(F.sum("n").alias("n"), sums.alias("equation"))


def solve_normal_equations(
    equations: DataFrame, key: str, settings: FactorSettings
) -> DataFrame:
    """Solve for the non-negative ``factors`` of each ``key`` and include its ``num_ratings``."""
    linear_system = F.expr("sort_array(collect_list(struct(axis, equation))).equation")
    solve_udf = F.arrow_udf(
        lambda systems, ridges: solve_non_negative(systems, ridges), "array<double>"
    )
    ridge = F.col("num_ratings") * float(settings.regularisation)
    return (
        equations.groupBy(key)
        .agg(F.max("n").alias("num_ratings"), linear_system.alias("system"))
        .select(key, "num_ratings", solve_udf("system", ridge).alias("factors"))
    )
