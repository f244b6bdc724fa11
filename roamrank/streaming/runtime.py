"""Helpers for starting streaming queries and replaying stored tables as streams."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roamrank.sources import schemas
from roamrank.sources.readers import read_table, table_path
from roamrank.storage import versions
from roamrank.storage.scratch import scratch_scope
from roamrank.storage.table import VersionedTable

# Cap the batch size so that an interrupted backfill of a large table loses little work.
MAX_FILES_PER_BATCH = 5_000


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream existing and new Parquet files from ``folder`` using the schema of ``table_name``."""
    reader = spark.readStream.schema(schemas.to_ddl(schemas.TABLES[table_name]))
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    staging_dir: str,
    n_batches: int = 3,
) -> DataFrame:
    """Replay a stored table in about ``n_batches`` micro-batches to backfill a streaming job.

    A table with too few files is first split into more files in ``staging_dir``. This happens only
    once, so that a restart sees the same files.
    """
    folder = table_path(data_dir, table_name)
    df = read_table(spark, data_dir, table_name)
    if len(df.inputFiles()) < max(n_batches, 2):
        if versions.get_current_version(spark, staging_dir) is None:
            rows_per_file = math.ceil(df.count() / n_batches)
            with versions.new_version(spark, staging_dir) as version:
                df.write.option("maxRecordsPerFile", rows_per_file).parquet(
                    version.folder
                )
        folder = versions.require_version(spark, staging_dir).folder
        df = spark.read.schema(df.schema).parquet(folder)
    files_per_batch = min(
        math.ceil(len(df.inputFiles()) / n_batches), MAX_FILES_PER_BATCH
    )
    return read_parquet_stream(spark, folder, table_name, files_per_batch)


def get_result_table(
    spark: SparkSession,
    output: str,
    partition: str | None = None,
    key: Sequence[str] = (),
) -> VersionedTable:
    """Return the result table of the streaming job that writes to ``output``."""
    return VersionedTable(spark, f"{output}/result", partition, key)


def start(
    stream_df: DataFrame,
    output: str,
    apply_batch: Callable[[DataFrame, int], object],
    interval: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``apply_batch``, which must be idempotent.

    With a trigger ``interval``, such as ``"1 minute"``, the query runs until stopped. Otherwise it
    processes the available files and terminates. The checkpoint is stored in ``output`` alongside
    the job's tables, so that they are always moved or deleted together.
    """

    def apply_in_scratch_scope(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            apply_batch(batch_df, batch_id)

    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    return (
        stream_df.writeStream.foreachBatch(apply_in_scratch_scope)
        .option("checkpointLocation", f"{output}/progress")
        .trigger(**trigger)
        .start()
    )
