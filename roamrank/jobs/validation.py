"""Quarantine invalid and duplicate trips before they reach a report."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamrank.functions.times import date_of
from roamrank.operators.trips import with_validation_status
from roamrank.sources import schemas
from roamrank.storage import files, versions


class ValidatedTrips(NamedTuple):
    """The deduplicated valid trips, and the quarantined rows with their ``verdict``."""

    clean: DataFrame
    quarantine: DataFrame

    def counts(self) -> DataFrame:
        """Count the rows of both tables by start date and ``verdict``."""
        combined_df = self.quarantine.unionByName(
            self.clean.withColumn("verdict", F.lit("ok"))
        )
        grouped = combined_df.groupBy(
            date_of("start_time").alias("trip_date"), "verdict"
        )
        return grouped.agg(F.count("*").alias("n_rows"))


def validate_trips(trips_df: DataFrame, output: str) -> ValidatedTrips:
    """Validate trips and publish the ``clean`` and ``quarantine`` tables.

    Both come from a single write and are replaced atomically, so they always reflect the same
    input.
    """
    spark = trips_df.sparkSession
    with versions.new_version(spark, output) as version:
        clean_dir, quarantine_dir = (
            f"{version.folder}/{name}" for name in ValidatedTrips._fields
        )
        with_validation_status(trips_df).write.partitionBy("verdict").parquet(
            quarantine_dir
        )
        if "verdict=ok" in files.list_names(spark, quarantine_dir):
            files.rename(spark, f"{quarantine_dir}/verdict=ok", clean_dir)
        else:
            trips_df.limit(0).write.parquet(clean_dir)
    return read_validated(spark, output)


def read_validated(spark: SparkSession, path: str) -> ValidatedTrips:
    """Read the ``clean`` and ``quarantine`` tables from the latest validation run."""
    folder = versions.require_version(spark, path).folder
    schema_ddl = schemas.to_ddl(schemas.TRIPS)
    return ValidatedTrips(
        spark.read.schema(schema_ddl).parquet(f"{folder}/clean"),
        spark.read.schema(f"{schema_ddl}, verdict string").parquet(
            f"{folder}/quarantine"
        ),
    )
