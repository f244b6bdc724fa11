"""Shared Spark helpers for the corpus operators: document keys and scratch space."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roamrank.llm.ragged import slice_by_bytes
from roamrank.storage.scratch import allocate_scratch_folder, scratch_scope

# Composite key that identifies a document and defines the corpus order. Both columns are non-null.
DOC_KEY_COLUMNS = ["doc_order", "doc_key"]
NULL_ID_SENTINEL = 2**63 - 1

ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def doc_key_columns() -> list[Column]:
    """Return the :data:`DOC_KEY_COLUMNS` expressions for a table with ``doc_id`` and ``text``."""
    doc_id = F.col("doc_id").cast("long")
    order = F.coalesce(doc_id, F.lit(NULL_ID_SENTINEL))
    key = F.xxhash64(doc_id, "text")
    return [order.alias("doc_order"), key.alias("doc_key")]


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return F.struct("*").alias("row")


def repeat_rows(df: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_column``, then drop that column."""
    chunk_size = 10_000
    remaining = F.explode(F.sequence(F.col(count_column), F.lit(1), F.lit(-chunk_size)))
    copies = F.explode(F.sequence(F.lit(1), F.least(count_column, F.lit(chunk_size))))
    return (
        df.withColumn(count_column, remaining)
        .withColumn(count_column, copies)
        .drop(count_column)
    )


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 8 MB, unless the session already sets a limit."""
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, "8m")


def make_batched_text_udf(
    kernel: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap ``kernel`` in an Arrow UDF, batched to a few megabytes of its first argument."""

    def apply(*columns: pa.Array) -> pa.Array:
        batches = (
            [column[rows] for column in columns] for rows in slice_by_bytes(columns[0])
        )
        return pa.concat_arrays([kernel(*batch) for batch in batches])

    limit_arrow_batches(SparkSession.active())
    return F.arrow_udf(apply, return_type)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Provide scratch space for a job that materializes intermediate tables.

    Each step's shuffle files are deleted once its table is written, and the tables are deleted on
    exit. Yields a function that writes a single result to a table that outlives the context.
    """
    result_path = allocate_scratch_folder(spark, "table")

    def save_result(result_df: DataFrame) -> DataFrame:
        result_df.write.parquet(result_path)
        return spark.read.schema(result_df.schema).parquet(result_path)

    limit_arrow_batches(spark)
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        with scratch_scope(spark):
            yield save_result
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_setting)
