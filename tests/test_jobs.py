"""Tests for reports on native file formats, the report runner, and the CLI."""

import csv
import json
import shutil
from pathlib import Path

import pytest

from roamrank import cli
from roamrank.jobs import reports, runner
from roamrank.operators import evaluation, ratings
from roamrank.operators.factors import fit_factors
from roamrank.plans import products_sql, reports_sql
from roamrank.sources import schemas
from roamrank.storage import versions
from roamrank.storage.table import VersionedTable
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    run_duckdb_query,
    make_table_from_dicts,
    get_sample_dir,
    stages_that_run,
    stop_at_commit,
    make_table_from_tuples,
    make_trip,
)


@pytest.fixture(scope="module")
def tables():
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="module")
def native(tables, tmp_path_factory):
    """Export the sample tables in their native text formats and return the paths by table name."""
    export_dir = tmp_path_factory.mktemp("native")
    headers = {
        "places": None,
        "product_ratings": None,
        "trips": [name.replace("_", " ") for name in schemas.TRIPS],
        "movies": ["movieId", "title", "genres"],
        "movie_ratings": ["userId", "movieId", "rating", "timestamp"],
    }
    for table, header in headers.items():
        with open(
            export_dir / f"{table}.csv", "w", newline="", encoding="utf-8"
        ) as csv_file:
            rows = run_duckdb_query(f"FROM {table}", tables)
            csv.writer(csv_file).writerows([header, *rows] if header else rows)
    fields = [schemas.CATALOG_FIELDS.get(name, name) for name in schemas.PRODUCTS]
    json_lines = [
        json.dumps(dict(zip(fields, row)))
        for row in run_duckdb_query("FROM products", tables)
    ]
    (export_dir / "products.json").write_text("\n".join(json_lines))
    features = [
        {
            "type": "Feature",
            "properties": {"zone": name},
            "geometry": json.loads(geometry),
        }
        for _, name, geometry in run_duckdb_query(
            "FROM zones ORDER BY feature_no", tables
        )
    ]
    collection = {"type": "FeatureCollection", "features": features}
    (export_dir / "zones.geojson").write_text(json.dumps(collection))
    return {path.stem: str(path) for path in export_dir.iterdir()}


EXACT_REPORTS = {
    "place_distance_report": reports_sql.PLACE_DISTANCES,
    "product_rating_report": reports_sql.PRODUCT_RATINGS,
    "similar_movies_report": reports_sql.SIMILAR_MOVIES,
    "zone_traffic_report": reports_sql.ZONE_TRAFFIC,
    "trip_distance_report": reports_sql.TRIP_DISTANCES,
    "station_traffic_report": reports_sql.STATION_TRAFFIC,
    "genre_rankings_report": reports_sql.GENRE_RANKINGS,
}


@pytest.mark.parametrize("name", EXACT_REPORTS)
def test_report_from_text_files_matches_reference_sql(
    spark, native, tables, output, name
):
    report = runner.REPORTS[name]
    paths = [native[table] for table in report.tables] + [output] * report.writes_files
    assert_matches_sql(report.run(spark, *paths), EXACT_REPORTS[name], tables)


def test_evaluation_reads_csv_with_inferred_schema(spark, native, tables):
    csv_result_df, parquet_result_df = (
        reports.recommender_evaluation(spark, path, seed=7)
        for path in (native["movie_ratings"], f"{tables}/movie_ratings.parquet")
    )
    assert_rows_equal(csv_result_df, parquet_result_df, tolerance=1e-4)


def test_evaluation_does_not_require_timestamps(spark, tmp_path):
    path = tmp_path / "ratings.csv"
    path.write_text(
        "userId,movieId,rating\n" + "".join(f"{n % 7},{n // 7},3\n" for n in range(49))
    )
    report = reports.recommender_evaluation(spark, str(path)).first()
    assert report.n_train + report.n_test == 49 and report.baseline_rmse == 0


def test_lowest_rated_file_is_sorted_and_overwritten_on_rerun(
    spark, native, tables, output
):
    for limit in (30, 10):
        input_paths = native["product_ratings"], native["products"]
        reports.product_rating_report(spark, *input_paths, output, k=limit)
    with open(
        f"{output}/{reports.LOWEST_RATED_FILE}", newline="", encoding="utf-8"
    ) as csv_file:
        actual = list(csv.reader(csv_file))
    expected = sorted(run_duckdb_query(products_sql.LOWEST_RATED_TITLES, tables))
    assert actual == [
        ["rating", "title"],
        *[[str(r), title or ""] for _, r, title in expected],
    ]


def test_map_data_includes_zones_outside_top_k(spark, native, output):
    report_df = reports.zone_traffic_report(
        spark, native["trips"], native["zones"], output, k=2
    )
    map_dir = versions.get_current_version(
        spark, f"{output}/{reports.MAP_FOLDER}"
    ).folder
    map_zones = (
        spark.read.json(map_dir).select("properties.zone", "properties.count").collect()
    )
    top_zones = (
        report_df.where("section = 'total'").select("zone_name", "n_trips").collect()
    )
    assert len(top_zones) == 2 and set(map(tuple, top_zones)) < set(
        map(tuple, map_zones)
    )


def test_station_profile_is_stored_sorted_with_coordinates(spark, tmp_path, output):
    trips = [
        make_trip(2, 1),
        make_trip(1, 2, "03-06 13:00", None),
        make_trip(1, 2, None, start_lat=1.5),
    ]
    make_table_from_dicts(spark, "trips", trips).write.parquet(str(tmp_path / "trips"))
    reports.station_traffic_report(spark, str(tmp_path / "trips"), output)
    profile_df = VersionedTable(spark, f"{output}/{reports.PROFILE_FOLDER}").read()
    assert profile_df.select(
        "station_id", "time_of_day", "side", "lat", "mean_trips"
    ).collect() == [
        (1, "afternoon", "start", 1.0, 1.0),
        (1, "afternoon", "start", 1.5, 1.0),
        (1, "morning", "end", 1.0, 1.0),
        (2, "morning", "start", 2.0, 1.0),
    ]


def write_rows(df, path):
    df.write.parquet(str(path))
    return str(path)


def count_full_scans(n_rows, stages):
    return sum(stage.inputRecords() >= n_rows for stage in stages)


def test_zone_report_scans_trips_once(spark, as_if_large, tmp_path, output):
    polygon = {
        "type": "Polygon",
        "coordinates": [[[9, 0], [11, 0], [11, 3], [9, 3], [9, 0]]],
    }
    zone = {"feature_no": 1, "zone_name": "A", "geometry_json": json.dumps(polygon)}
    trips = [make_trip(1, 2)] * 200 + [
        make_trip(None, 2),
        make_trip(1, 2, end_lat=None),
    ]
    trips_path = write_rows(
        make_table_from_dicts(spark, "trips", trips), tmp_path / "trips"
    )
    zones_path = write_rows(
        make_table_from_dicts(spark, "zones", [zone]), tmp_path / "zones"
    )
    with stages_that_run(spark) as stages:
        actual = reports.zone_traffic_report(
            spark, trips_path, zones_path, output
        ).collect()
    expected = [("starts", 1, "A", 201), ("ends", 1, "A", 201), ("total", 1, "A", 402)]
    assert_rows_equal(actual, [*expected, ("starts", 2, None, 1), ("ends", 2, None, 1)])
    assert count_full_scans(len(trips), stages) == 1


def test_station_report_computes_locations_once(spark, as_if_large, tmp_path, output):
    days = [f"{month:02d}-{day:02d}" for month in range(1, 5) for day in range(1, 26)]
    trips = [make_trip(1, None, f"{day} 08:00", f"{day} 08:10") for day in days]
    path = write_rows(make_table_from_dicts(spark, "trips", trips), tmp_path / "trips")
    with stages_that_run(spark) as stages:
        reports.station_traffic_report(spark, path, output)
    profile_df = VersionedTable(spark, f"{output}/{reports.PROFILE_FOLDER}").read()
    expected = [(1, "start", 1.0, 1.0), (None, "end", None, 1.0)] * 4
    assert_rows_equal(
        profile_df.select("station_id", "side", "lat", "mean_trips"), expected
    )
    # The daily start and end counts are scanned once for the means and once for the locations.
    assert count_full_scans(2 * len(days), stages) == 2


def test_evaluation_scans_train_test_split_three_times(spark, as_if_large, tmp_path):
    rows = [
        (user, movie, 1.0 + user * movie % 5)
        for user in range(100)
        for movie in range(60)
    ]
    ratings_df = make_table_from_tuples(
        spark, "movie_ratings", "user_id movie_id rating", rows
    )
    path = write_rows(ratings_df, tmp_path / "ratings")
    with stages_that_run(spark) as stages:
        report = reports.recommender_evaluation(spark, path).first()
    assert report.n_train + report.n_test == len(rows)
    # Creating the split takes one additional scan.
    assert count_full_scans(len(rows), stages) == 4


@pytest.mark.parametrize("n_users", [0, 9])
def test_evaluation_handles_duplicate_null_and_no_ratings(spark, tmp_path, n_users):
    rows = [
        (user, movie, 0.5 + user * movie % 5)
        for user in range(n_users)
        for movie in range(7)
    ]
    rows += [*rows[:10], (1, 1, None)]
    ratings_df = make_table_from_tuples(
        spark, "movie_ratings", "user_id movie_id rating", rows
    )
    train_df, test_df = ratings.split_train_test(ratings_df)
    assert_rows_equal(
        reports.recommender_evaluation(
            spark, write_rows(ratings_df, tmp_path / "ratings")
        ),
        evaluation.compare_with_baseline(fit_factors(train_df), train_df, test_df),
        tolerance=1e-5,
    )


def test_resumed_run_recomputes_only_missing_reports(spark, tables, output):
    failed_report = "zone_traffic_report"
    with stop_at_commit(failed_report):
        runner.run_reports(spark, tables, output)
    with pytest.raises(FileNotFoundError):
        runner.read_result(spark, output, failed_report)
    versions_before = {
        name: versions.get_current_version(spark, f"{output}/{name}")
        for name in EXACT_REPORTS
    }

    row_counts = dict(runner.run_reports(spark, tables, output).collect())
    assert row_counts.pop("recommender_evaluation") == 1
    assert row_counts == {
        name: len(run_duckdb_query(sql, tables)) for name, sql in EXACT_REPORTS.items()
    }
    for name, sql in EXACT_REPORTS.items():
        assert_matches_sql(runner.read_result(spark, output, name), sql, tables)
        is_unchanged = (
            versions.get_current_version(spark, f"{output}/{name}")
            == versions_before[name]
        )
        assert is_unchanged == (name != failed_report)


def test_report_fails_fast_on_invalid_input_schema(spark, tables, tmp_path, output):
    shutil.copy(f"{tables}/movies.parquet", tmp_path / "trips.parquet")
    with pytest.raises(schemas.SchemaError, match="start_time is missing"):
        runner.run_reports(spark, str(tmp_path), output, ["trip_distance_report"])
    assert not Path(output).exists()


def test_cli_forwards_report_parameters(spark, native, output):
    input_args = ["--ratings", native["movie_ratings"], "--movies", native["movies"]]
    options = ["--genres", "Drama", "--length", "2", "--save", output]
    cli.main(["report", "genre_rankings_report", *input_args, *options])
    assert_rows_equal(
        spark.read.parquet(output).groupBy("genre").count(), [("Drama", 1 + 4 * 2)]
    )


def test_replayed_file_does_not_overwrite_later_load(spark, tmp_path, output, capsys):
    header = "userId,movieId,rating,timestamp\n"
    (tmp_path / "monday.csv").write_text(header + "1,589,1,100\n1,589,2,100\n")
    (tmp_path / "friday.csv").write_text(header + "1,589,4.5,100\n")
    for file_name in ("monday.csv", "friday.csv", "monday.csv"):
        cli.main(["load", "movie_ratings", str(tmp_path / file_name), output])
    assert "4.5" in capsys.readouterr().out
    current_df = VersionedTable(spark, f"{output}/current").read()
    assert_rows_equal(current_df.drop("line_id"), [(1, 589, 4.5, 100)])


@pytest.mark.parametrize("command", [[], ["report"], ["stream"], ["query"]])
def test_help_lists_available_commands(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([*command, "--help"])
    assert ("zone_traffic" if command else "run-all") in capsys.readouterr().out
