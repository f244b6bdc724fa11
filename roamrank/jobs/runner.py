"""Run reports concurrently and resume interrupted runs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from roamrank.jobs import reports
from roamrank.scaling.tasks import run_concurrently
from roamrank.sources.readers import read_table, table_path
from roamrank.storage import versions
from roamrank.storage.scratch import get_checkpoint_folder, scratch_scope

RESULT_FOLDER = "result"


@dataclass(frozen=True)
class Report:
    """A report function, its input tables, and whether it also takes an output folder."""

    run: Callable[..., DataFrame]
    tables: tuple[str, ...]
    writes_files: bool = False


REPORTS = {
    report.run.__name__: report
    for report in (
        Report(reports.place_distance_report, ("places",)),
        Report(
            reports.product_rating_report,
            ("product_ratings", "products"),
            writes_files=True,
        ),
        Report(reports.similar_movies_report, ("movie_ratings", "movies")),
        Report(reports.zone_traffic_report, ("trips", "zones"), writes_files=True),
        Report(reports.trip_distance_report, ("trips",)),
        Report(reports.station_traffic_report, ("trips",), writes_files=True),
        Report(reports.genre_rankings_report, ("movie_ratings", "movies")),
        Report(reports.recommender_evaluation, ("movie_ratings",)),
    )
}


def run_reports(
    spark: SparkSession,
    data_dir: str,
    output: str,
    names: Sequence[str] = (*REPORTS,),
    at_a_time: int = 4,
) -> DataFrame:
    """Run reports on a folder of tables, skipping those already completed in the output folder.

    A report's result and auxiliary files are published atomically under ``<output>/<name>``, so an
    interrupted run never exposes a partial report. A failed report does not block the others; its
    error is raised after they finish. If the input tables change in place, use a new output folder.
    """
    unknown_names = sorted(set(names) - set(REPORTS))
    if unknown_names:
        raise ValueError(
            f"unknown reports {unknown_names}; choose from {list(REPORTS)}"
        )
    get_checkpoint_folder(spark)

    def run_report(name: str) -> tuple[str, int]:
        return name, _ensure_result(spark, name, data_dir, f"{output}/{name}")

    row_counts = run_concurrently(spark, run_report, dict.fromkeys(names), at_a_time)
    return spark.createDataFrame(row_counts, "job_name string, n_rows bigint")


def read_result(spark: SparkSession, output: str, name: str) -> DataFrame:
    """Read the stored result of a report."""
    version = versions.require_version(spark, f"{output}/{name}")
    return spark.read.parquet(f"{version.folder}/{RESULT_FOLDER}")


def _ensure_result(spark: SparkSession, name: str, data_dir: str, output: str) -> int:
    current_version = versions.get_current_version(spark, output)
    if current_version and current_version.notes["data_dir"] == data_dir:
        return current_version.notes["n_rows"]
    report = REPORTS[name]
    for table in report.tables:
        read_table(spark, data_dir, table)
    paths = [table_path(data_dir, table) for table in report.tables]
    with scratch_scope(spark), versions.new_version(spark, output) as version:
        if report.writes_files:
            paths.append(version.folder)
        result_path = f"{version.folder}/{RESULT_FOLDER}"
        report.run(spark, *paths).write.parquet(result_path)
        version.notes = {
            "data_dir": data_dir,
            "n_rows": spark.read.parquet(result_path).count(),
        }
    return version.notes["n_rows"]
