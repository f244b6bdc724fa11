"""Incremental updates to a factor model between full training runs.

The trained movie factors form a frozen base model. Each batch refits its users against that base,
then refits every movie they rated against all of its raters. Normal equations are stored for
popular movies, so these need only the deltas from the batch's users, however many other raters they
have. Other movies are refitted from their ratings, which are cheaper to shuffle than equations.
Because the base is frozen, the model depends only on the ratings so far, not on batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roamrank.jobs import loads, models
from roamrank.operators import factors, merges
from roamrank.operators.factors import FactorModel, FactorSettings
from roamrank.operators.ratings import USER_MOVIE_KEYS, drop_null_ratings
from roamrank.scaling.joins import lookup_join, bloom_anti_join
from roamrank.storage import versions
from roamrank.storage.scratch import materialize
from roamrank.storage.table import VersionedTable
from roamrank.streaming.runtime import get_result_table, start

# A movie with more ratings than this is considered popular.
HIT_RATINGS = 1_000
RATING_COLUMNS = (*USER_MOVIE_KEYS, "rating")


def refresh_factor_model(
    lines: DataFrame,
    history: DataFrame,
    output: str,
    settings: FactorSettings = FactorSettings(),
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update the user and movie factors as rating files arrive.

    The first run trains on the current ratings in ``history``; a restart reuses the stored state.
    The result has ``kind, entity_id, num_ratings, factors`` and an ``origin``, which is ``trained``
    for factors not refitted since training and ``folded_in`` otherwise.
    """
    spark = lines.sparkSession
    ratings = VersionedTable(spark, f"{output}/ratings", key=USER_MOVIE_KEYS)
    equations = VersionedTable(spark, f"{output}/equations", key=["movie_id", "axis"])
    model = get_result_table(spark, output, key=["kind", "entity_id"])
    base_model_path = f"{output}/trained"
    if not ratings.exists():
        ratings.replace(
            merges.current_ratings(
                merges.as_initial_versions(drop_null_ratings(history))
            )
        )
    if versions.get_current_version(spark, base_model_path) is None:
        models.export_model(ratings.read(), base_model_path, settings)
    base = _BaseModel(spark, base_model_path)
    if not equations.exists():
        trained_movies = base.table.where("kind = 'movie'").withColumnRenamed(
            "entity_id", "movie_id"
        )
        popular_ratings = _filter_by_movies(
            ratings.read(), _get_popular_movie_ids(trained_movies)
        )
        equations.replace(
            base.added(base.movie_terms(popular_ratings, base.model.users))
        )
    if not model.exists():
        model.replace(base.table.withColumn("origin", F.lit("trained")))

    def lookup_user_factors(df: DataFrame) -> DataFrame:
        matched = model.lookup(df.selectExpr("user_id AS entity_id")).where(
            "kind = 'user'"
        )
        return materialize(matched.selectExpr("entity_id AS user_id", "factors"))

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming = loads.parse_valid_ratings(batch_df, output)
        batch_user_ids = materialize(incoming.select("user_id").distinct())
        candidates = ratings.read_near(incoming).unionByName(incoming)
        upserts = materialize(merges.current_ratings(candidates))
        old_ratings = materialize(
            ratings.lookup(batch_user_ids).select(*RATING_COLUMNS)
        )
        unchanged = bloom_anti_join(old_ratings, upserts.select(*USER_MOVIE_KEYS))
        merged_ratings = materialize(
            unchanged.unionByName(upserts.select(*RATING_COLUMNS))
        )
        user_factors = materialize(base.fit_users(merged_ratings))

        affected_ids = materialize(merged_ratings.select("movie_id").distinct())
        popular_ids = materialize(
            equations.lookup(affected_ids).select("movie_id").distinct()
        )
        stored_long_tail = ratings.lookup(
            _filter_by_movies(affected_ids, popular_ids, "left_anti")
        ).select(*RATING_COLUMNS)
        other_user_ratings = materialize(
            stored_long_tail.join(batch_user_ids, "user_id", "left_anti")
        )
        long_tail_ratings = _filter_by_movies(
            merged_ratings, popular_ids, "left_anti"
        ).unionByName(other_user_ratings)
        all_user_factors = user_factors.select("user_id", "factors").union(
            lookup_user_factors(other_user_ratings)
        )
        long_tail_factors = materialize(
            base.fit_movies(long_tail_ratings, all_user_factors)
        )

        deltas = (
            base.movie_terms(
                _filter_by_movies(merged_ratings, popular_ids), user_factors
            )
            .union(
                base.movie_terms(
                    _filter_by_movies(old_ratings, popular_ids),
                    lookup_user_factors(batch_user_ids),
                    -1,
                )
            )
            .union(
                base.movie_terms(
                    _filter_by_movies(
                        long_tail_ratings, _get_popular_movie_ids(long_tail_factors)
                    ),
                    all_user_factors,
                )
            )
        )

        # Write order matters: after a failure, each unwritten table gets the same update on replay.
        equations.merge(base.added(deltas), base.added, batch_id)
        movie_factors = long_tail_factors.unionByName(
            base.solve_movies(equations.lookup(popular_ids))
        )
        model.append(
            _to_folded_in_factors("user", user_factors).union(
                _to_folded_in_factors("movie", movie_factors)
            ),
            batch_id,
        )
        ratings.append(upserts, batch_id)

    return start(lines, output, apply_batch, every)


class _BaseModel:
    """The frozen trained model that later ratings are folded into."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = models.read_factors(spark, path)
        self._settings = models.read_settings(spark, path)
        self.model = FactorModel.from_table(self.table, self._settings)
        # Users who have rated only unknown movies fall back to the mean user factors.
        mean_exprs = [
            f"coalesce(avg(factors[{axis}]), 1)" for axis in range(self._settings.rank)
        ]
        self._average_user = list(self.model.users.selectExpr(*mean_exprs).first())

    def fit_users(self, ratings: DataFrame) -> DataFrame:
        fitted = factors.fold_in(ratings, "user_id", self.model.movies, self._settings)
        return (
            ratings.groupBy("user_id")
            .agg(F.count("*").alias("num_ratings"))
            .join(fitted.drop("num_ratings"), "user_id", "left")
            .withColumn("factors", F.coalesce("factors", F.lit(self._average_user)))
        )

    def movie_terms(
        self, ratings: DataFrame, user_factors: DataFrame, sign: int = 1
    ) -> DataFrame:
        joined = lookup_join(
            ratings, user_factors.select("user_id", "factors"), ["user_id"]
        )
        return factors.normal_equation_terms(
            joined, "movie_id", self._settings.rank, sign
        )

    def added(self, terms: DataFrame) -> DataFrame:
        return factors.sum_normal_equations(terms, "movie_id", self._settings.rank)

    def fit_movies(self, ratings: DataFrame, user_factors: DataFrame) -> DataFrame:
        return factors.fold_in(ratings, "movie_id", user_factors, self._settings)

    def solve_movies(self, equations: DataFrame) -> DataFrame:
        return factors.solve_normal_equations(equations, "movie_id", self._settings)


def _get_popular_movie_ids(movies: DataFrame) -> DataFrame:
    return materialize(
        movies.where(F.col("num_ratings") > HIT_RATINGS).select("movie_id")
    )


def _filter_by_movies(
    df: DataFrame, movies: DataFrame, how: str = "left_semi"
) -> DataFrame:
    return lookup_join(df, movies, ["movie_id"], how)


def _to_folded_in_factors(kind: str, fitted: DataFrame) -> DataFrame:
    key_exprs = f"'{kind}' AS kind", f"{kind}_id AS entity_id"
    return fitted.selectExpr(
        *key_exprs, "num_ratings", "factors", "'folded_in' AS origin"
    )
