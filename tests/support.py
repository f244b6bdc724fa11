"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import datetime
import itertools
import math
import os
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roamrank.sources import schemas
from roamrank.storage import files

SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
}


def get_sample_dir(scale: str = "sf0.01") -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def make_table_from_dicts(
    spark: SparkSession, table: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Build a DataFrame with the schema of ``table`` from dicts; omitted columns are null."""
    schema = StructType.fromDDL(schemas.to_ddl(schemas.TABLES[table]))
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def make_table_from_tuples(
    spark: SparkSession, table: str, columns: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Build an input DataFrame from tuples of values for the space-separated ``columns``."""
    return make_table_from_dicts(
        spark, table, (dict(zip(columns.split(), row)) for row in rows)
    )


def at(text: str | None) -> datetime.datetime | None:
    """Parse text such as ``03-06 08:00`` into a naive datetime in 2024."""
    return text and datetime.datetime.fromisoformat(f"2024-{text}")


def make_trip(
    start=1, end=2, leaves="03-06 08:00", arrives="03-06 08:10", **overrides
) -> dict:
    """Build a trip row with valid defaults. Station ``n`` is at latitude ``n``, longitude 10."""
    row = {"start_time": at(leaves), "stop_time": at(arrives), "bike_id": 1}
    for side, station_id in (("start", start), ("end", end)):
        row[f"{side}_station_id"] = station_id
        row[f"{side}_lat"], row[f"{side}_lon"] = float(station_id or 0), 10.0
    return row | overrides


def great_circle_km(lat_a: float, lon_a: float, lat_b: float, lon_b: float) -> float:
    """Compute distance by Vincenty's spherical formula, independently of the library's haversine."""
    phi_a, phi_b, delta_lon = map(math.radians, (lat_a, lat_b, lon_b - lon_a))
    sin_angle = math.hypot(
        math.cos(phi_b) * math.sin(delta_lon),
        math.cos(phi_a) * math.sin(phi_b)
        - math.sin(phi_a) * math.cos(phi_b) * math.cos(delta_lon),
    )
    cos_angle = math.sin(phi_a) * math.sin(phi_b) + math.cos(phi_a) * math.cos(
        phi_b
    ) * math.cos(delta_lon)
    return 6371 * math.atan2(sin_angle, cos_angle)


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in changed}
    try:
        for key, value in changed.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def make_raw_lines_df(
    spark: SparkSession, lines_by_file: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Build a DataFrame of raw lines, assigning ``line_id`` in the given file order."""
    lines = [
        {"file_name": file_name, "line_no": line_no, "raw_line": raw_line}
        for file_name, raw_lines in lines_by_file.items()
        for line_no, raw_line in enumerate(raw_lines, start=1)
    ]
    lines_with_ids = [
        {"line_id": line_id, **line} for line_id, line in enumerate(lines, start=1)
    ]
    return make_table_from_dicts(spark, "trip_lines", lines_with_ids)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(table)).create_view(table.stem)
    return connection


def run_duckdb_query(sql: str, data_dir: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def _sort_key(row: Sequence) -> tuple:
    exact_key = [
        "" if isinstance(value, float) and value == value else repr(value)
        for value in row
    ]
    return exact_key, [
        round(value, 7) for value in row if isinstance(value, float) and value == value
    ]


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


def assert_rows_equal(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert DataFrames or sequences match in any row order, with floats within ``tolerance``."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        matches = len(actual_row) == len(expected_row) and all(
            _values_match(*p, tolerance) for p in zip(actual_row, expected_row)
        )
        assert (
            matches
        ), f"got {actual_row}, expected {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the columns, types and rows that ``sql`` returns in DuckDB."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [
            SPARK_TYPES[str(duckdb_type)] for duckdb_type in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, expected_types))
        assert_rows_equal(df, expected.fetchall())


@contextmanager
def started_together(
    request, parameter: str, check: Callable
) -> Iterator[dict[object, Future]]:
    """Run ``check`` concurrently for a module's selected cases, as small Spark jobs mostly wait."""
    selected_items = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = dict.fromkeys(item.callspec.params[parameter] for item in selected_items)
    pool = ThreadPoolExecutor(4)
    try:
        yield {case: pool.submit(check, case) for case in cases}
    finally:
        pool.shutdown(cancel_futures=True)


@contextmanager
def plans_that_run(spark: SparkSession, see: Callable[[str], object]) -> Iterator[None]:
    """Call ``see`` with the physical plan of each DataFrame written or collected in the block."""

    def wrap_action(action: Callable) -> Callable:
        def wrapper(self, *args, **kwargs):
            df = self._df if isinstance(self, DataFrameWriter) else self
            see(df._jdf.queryExecution().sparkPlan().toString())
            return action(self, *args, **kwargs)

        return wrapper

    actions_by_class = {
        DataFrameWriter: ("parquet", "csv", "text", "save"),
        type(spark.range(0)): ("collect", "toArrow", "count", "isEmpty"),
    }
    with ExitStack() as patches:
        for cls, names in actions_by_class.items():
            for name in names:
                patches.enter_context(
                    mock.patch.object(cls, name, wrap_action(getattr(cls, name)))
                )
        yield


@contextmanager
def stages_that_run(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with the metrics of each Spark stage in the block."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    stages = []
    sc.addJobTag(tag)
    try:
        yield stages
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    # In a long session, Spark immediately evicts skipped stages from the status store.
    retained_stage_ids = filter(sc.statusTracker().getStageInfo, stage_ids)
    stages += map(jvm_sc.statusStore().lastStageAttempt, retained_stage_ids)


def total_io_bytes(stages: Iterable) -> int:
    """Sum the shuffle write, disk spill and output bytes of the stages."""
    return sum(
        s.shuffleWriteBytes() + s.diskBytesSpilled() + s.outputBytes() for s in stages
    )


def count_new_rows(directory: str, seen_files: set[Path]) -> int:
    """Count rows in unseen Parquet files under ``directory`` and add the files to ``seen_files``."""
    new_files = set(Path(directory).rglob("part-*.parquet")) - seen_files
    seen_files |= new_files
    return sum(pq.read_metadata(path).num_rows for path in new_files)


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_at_commit(table: str, after: int = 0) -> Iterator[None]:
    """Allow ``after`` commits to a directory named ``table``, then fail the job on the next one."""
    write_json = files.write_json
    commit_counter = itertools.count()

    def failing_write_json(spark: SparkSession, path: str, content: dict) -> None:
        if path.split("/")[-3] == table and next(commit_counter) >= after:
            raise SimulatedJobFailure(f"stopped before {path}")
        write_json(spark, path, content)

    with mock.patch.object(files, "write_json", failing_write_json):
        with pytest.raises(Exception, match="stopped before"):
            yield
