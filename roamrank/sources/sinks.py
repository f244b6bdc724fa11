"""Exports for downstream consumers: CSV reports and JSON map data.

A folder export is published as a new version that atomically replaces the previous export (see
:mod:`roamrank.storage.versions`). The ``_LATEST`` file in the output folder points to the
subfolder of the current version. Every writer returns the path that it wrote.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from roamrank.sources.readers import CSV_DIALECT, read_csv
from roamrank.sources.schemas import Schema
from roamrank.storage import files, versions
from roamrank.storage.scratch import get_checkpoint_folder

LATEST_FILE = "_LATEST"
# Preserve leading and trailing whitespace. An explicit line separator keeps embedded line breaks
# unchanged.
LOSSLESS_CSV_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
}


def _write_csv(df: DataFrame, folder: str) -> None:
    df.write.options(header=True, **CSV_DIALECT, **LOSSLESS_CSV_OPTIONS).csv(folder)


def export_csv(df: DataFrame, output_dir: str, single_file: bool = False) -> str:
    """Publish a folder of UTF-8 CSV files, each with a header and quotes escaped by doubling.

    ``single_file`` writes from a single task, so it is meant for small reports.
    """
    with versions.new_version(df.sparkSession, output_dir) as version:
        _write_csv(df.repartition(1) if single_file else df, version.folder)
    return _write_latest_pointer(df.sparkSession, output_dir, version)


def write_csv_report(df: DataFrame, path: str, order: Sequence[Column | str]) -> str:
    """Write a small DataFrame, sorted by ``order``, to a single CSV file at ``path``."""
    spark = df.sparkSession
    with files.ManagedFolder(
        spark, get_checkpoint_folder(spark), "report"
    ) as staging_dir:
        _write_csv(df.repartition(1).sortWithinPartitions(*order), staging_dir)
        (part_file,) = [
            name
            for name in files.list_names(spark, staging_dir)
            if name.endswith(".csv")
        ]
        files.copy_file(spark, f"{staging_dir}/{part_file}", path)
    return path


def read_csv_export(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read back a CSV file or folder written by this module, preserving values exactly."""
    return read_csv(spark, path, schema, multiLine=True, **LOSSLESS_CSV_OPTIONS)


def export_json(df: DataFrame, output_dir: str, folder_per: str | None = None) -> str:
    """Publish a folder of JSON Lines files, optionally partitioned by the ``folder_per`` column."""
    with versions.new_version(df.sparkSession, output_dir) as version:
        df.write.save(version.folder, "json", partitionBy=folder_per)
    return _write_latest_pointer(df.sparkSession, output_dir, version)


def _write_latest_pointer(
    spark: SparkSession, output_dir: str, version: versions.Version
) -> str:
    files.write_text(spark, f"{output_dir}/{LATEST_FILE}", version.name)
    return version.folder
