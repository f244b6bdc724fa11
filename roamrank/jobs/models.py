"""Jobs that train, tune and apply the matrix factorisation model and persist the results."""

from __future__ import annotations

from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession

from roamrank.operators.evaluation import tune_factors
from roamrank.operators.factors import FactorModel, FactorSettings, fit_factors
from roamrank.operators.recommendations import recommend_by_factors
from roamrank.storage import versions
from roamrank.storage.scratch import scratch_scope
from roamrank.storage.table import VersionedTable


def export_model(
    ratings_df: DataFrame, output: str, settings: FactorSettings = FactorSettings()
) -> DataFrame:
    """Train on all ratings, publish the factors and settings, and return the saved factors."""
    spark = ratings_df.sparkSession
    with scratch_scope(spark), versions.new_version(spark, output) as version:
        fit_factors(ratings_df, settings).as_table(ratings_df).write.parquet(
            version.folder
        )
        version.notes = asdict(settings)
    return read_factors(spark, output)


def read_factors(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported model as ``kind, entity_id, num_ratings, factors``."""
    return spark.read.parquet(versions.require_version(spark, path).folder)


def read_settings(spark: SparkSession, path: str) -> FactorSettings:
    """Read the hyperparameters of an exported model, or those selected by a tuning run."""
    return FactorSettings(**versions.require_version(spark, path).notes)


def load_model(spark: SparkSession, path: str) -> FactorModel:
    """Load an exported model for scoring."""
    return FactorModel.from_table(read_factors(spark, path), read_settings(spark, path))


def tune_model(
    ratings_df: DataFrame, output: str, base_settings: FactorSettings = FactorSettings()
) -> DataFrame:
    """Tune rank and regularisation, and publish the trial results with the best settings."""
    trials_df = tune_factors(ratings_df, base=base_settings)
    best = trials_df.where("is_best").first()
    best_settings = replace(
        base_settings, rank=best.factor_rank, regularisation=best.regularisation
    )
    with versions.new_version(ratings_df.sparkSession, output) as version:
        trials_df.write.parquet(version.folder)
        version.notes = asdict(best_settings)
    return trials_df


def recommend_movies(
    ratings_df: DataFrame,
    movies_df: DataFrame,
    output: str,
    settings: FactorSettings = FactorSettings(),
    k: int = 10,
) -> DataFrame:
    """Train and publish a ``model``, then load it to generate the ``recommendations`` table."""
    spark = ratings_df.sparkSession
    export_model(ratings_df, f"{output}/model", settings)
    with scratch_scope(spark):
        top_k_df = recommend_by_factors(
            load_model(spark, f"{output}/model"), ratings_df, movies_df, k
        )
        return (
            VersionedTable(spark, f"{output}/recommendations").replace(top_k_df).read()
        )
