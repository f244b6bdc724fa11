"""Incremental load jobs that update stored tables from batches of text files.

Each job maintains two tables in its output folder: ``current`` and ``quarantine``. The first run
seeds ``current`` from ``initial``, and later runs ignore that argument. Every job is idempotent,
so an interrupted load can be recovered by rerunning it. A job shuffles and writes only the rows
affected by the incoming batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roamrank.operators import merges
from roamrank.operators.products import filter_valid_product_ids
from roamrank.operators.ratings import USER_MOVIE_KEYS, drop_null_ratings
from roamrank.scaling.joins import lookup_join
from roamrank.sources import lines as line_parsers
from roamrank.sources import schemas
from roamrank.storage.scratch import materialize, scratch_scope
from roamrank.storage.table import VersionedTable

START_DATE_EXPR = "CAST(start_time AS DATE)"
MOVIE_RATING_RANGE = (0.5, 5.0)


def ingest_files(spark: SparkSession, path: str, output: str) -> DataFrame:
    """Read text files as lines, with IDs that follow all those already ingested into ``output``.

    The ``files`` manifest table records each file's ID range, so a redelivered file keeps its
    original IDs and cannot overwrite a later batch. Files must not change after ingestion.
    """
    lines = line_parsers.read_lines(spark, path)
    manifest = VersionedTable(spark, f"{output}/files")
    id_ranges_df = lines.groupBy("file_name").agg(
        F.min("line_id").alias("first_id"), F.max("line_id").alias("last_id")
    )
    ingested_df = manifest.read_near(id_ranges_df)
    max_line_id = ingested_df.agg(F.max("last_id")).first()[0] or 0
    offset_ids = {name: F.col(name) + max_line_id for name in ("first_id", "last_id")}
    manifest.append(
        id_ranges_df.join(ingested_df, "file_name", "left_anti").withColumns(offset_ids)
    )
    joined_df = lookup_join(lines, manifest.read(), ["file_name"])
    return joined_df.withColumn("line_id", F.expr("first_id + line_no - 1")).select(
        *schemas.LINES
    )


def load_trips(
    lines: DataFrame, output: str, initial: DataFrame | None = None
) -> VersionedTable:
    """Deduplicate incoming trips and append those not already stored, however late they arrive.

    Only the start-date partitions present in the batch are read, and no existing file is rewritten.
    The ``delivered`` flag distinguishes appended trips from the initial ones.
    """
    spark = lines.sparkSession
    table = VersionedTable(spark, f"{output}/current", START_DATE_EXPR)
    if initial is not None and not table.exists():
        table.replace(initial.withColumn("delivered", F.lit(False)))
    with scratch_scope(spark):
        valid_df = quarantine_invalid_rows(
            line_parsers.parse_trip_lines(lines), _malformed_reason(), output
        )
        new_trips_df = table.unseen(valid_df.select(*schemas.TRIPS))
        return table.append(new_trips_df.withColumn("delivered", F.lit(True)))


def load_movie_ratings(
    lines: DataFrame, output: str, initial: DataFrame | None = None
) -> VersionedTable:
    """Upsert the latest rating per user and movie. Stale records never overwrite newer ones."""
    spark = lines.sparkSession
    table = VersionedTable(spark, f"{output}/current", key=USER_MOVIE_KEYS)
    if initial is not None and not table.exists():
        table.replace(
            merges.current_ratings(
                merges.as_initial_versions(drop_null_ratings(initial))
            )
        )
    with scratch_scope(spark):
        return table.merge(parse_valid_ratings(lines, output), merges.current_ratings)


def parse_valid_ratings(lines: DataFrame, output: str) -> DataFrame:
    """Parse ``lines`` into versioned rating records and quarantine the invalid lines."""
    reason = (
        _malformed_reason()
        .when(F.expr("user_id IS NULL OR movie_id IS NULL"), "missing_id")
        .when(F.expr("rating IS NULL OR rated_epoch IS NULL"), "missing_value")
        .when(~F.col("rating").between(*MOVIE_RATING_RANGE), "off_scale")
    )
    valid_df = quarantine_invalid_rows(
        line_parsers.parse_rating_lines(lines), reason, output
    )
    return valid_df.select(*schemas.MOVIE_RATINGS, "line_id")


def load_catalog(
    lines: DataFrame, output: str, initial: DataFrame | None = None
) -> VersionedTable:
    """Upsert products by ID, replacing the entire row with the latest crawled record."""
    spark = lines.sparkSession
    table = VersionedTable(spark, f"{output}/current", key=["product_id"])
    if initial is not None and not table.exists():
        table.replace(
            merges.current_products(
                merges.as_initial_versions(filter_valid_product_ids(initial))
            )
        )
    has_string_id = line_parsers.is_json_string(
        "raw_line", schemas.CATALOG_FIELDS["product_id"]
    )
    reason = F.when(~F.col("is_object"), "malformed").when(
        ~has_string_id | (F.col("product_id") == ""), "missing_id"
    )
    with scratch_scope(spark):
        valid_df = quarantine_invalid_rows(
            line_parsers.parse_catalog_lines(lines), reason, output
        )
        return table.merge(
            valid_df.select(*schemas.PRODUCTS, "line_id"), merges.current_products
        )


def load_places(
    lines: DataFrame, output: str, initial: DataFrame | None = None
) -> VersionedTable:
    """Upsert places by ID, replacing the entire row with the latest valid record."""
    spark = lines.sparkSession
    table = VersionedTable(spark, f"{output}/current", key=["place_id"])
    if initial is not None and not table.exists():
        table.replace(merges.as_initial_versions(initial))
    reason = _malformed_reason().when(F.col("place_id").isNull(), "missing_id")
    with scratch_scope(spark):
        valid_df = quarantine_invalid_rows(
            line_parsers.parse_place_lines(lines), reason, output
        )
        return table.merge(
            valid_df.select(*schemas.PLACES, "line_id"), merges.current_places
        )


def quarantine_invalid_rows(
    parsed_df: DataFrame, reason: Column, output: str
) -> DataFrame:
    """Quarantine each row with a non-null ``reason`` exactly once, and return the valid rows."""
    flagged_df = materialize(parsed_df.withColumn("reason", reason))
    invalid_df = flagged_df.where(F.col("reason").isNotNull()).select(
        *schemas.LINES, "reason"
    )
    quarantine = VersionedTable(parsed_df.sparkSession, f"{output}/quarantine")
    quarantine.append(quarantine.unseen(invalid_df))
    return flagged_df.where(F.col("reason").isNull())


def _malformed_reason() -> Column:
    return F.when(F.col("malformed"), "malformed")
