"""Loads of deliveries. The damaged lines in this module are made up for the tests."""

import json

import pytest

from roamrank.jobs import loads, validation
from roamrank.operators import merges
from roamrank.sources import schemas
from roamrank.storage.table import VersionedTable
from tests.support import (
    assert_rows_equal,
    make_table_from_dicts,
    make_raw_lines_df,
    count_new_rows,
    stop_at_commit,
    make_table_from_tuples,
    make_trip,
)


def to_csv_line(row, schema):
    return ",".join("" if row.get(name) is None else str(row[name]) for name in schema)


def read_quarantined_rows(spark, output):
    quarantine_df = VersionedTable(spark, f"{output}/quarantine").read()
    return quarantine_df.select("file_name", "line_no", "reason")


def make_deliveries(spark, files, delivery_order):
    """Return the files as one batch, or one batch per file, newest first, then a full replay."""
    lines_df = make_raw_lines_df(spark, files)
    if delivery_order == "at once":
        return [lines_df]
    return [
        *[lines_df.where(lines_df.file_name == name) for name in reversed(files)],
        lines_df,
    ]


parametrize_delivery_order = pytest.mark.parametrize(
    "plan", ["at once", "backwards and again"]
)


def test_validation_overwrites_both_tables_and_keeps_only_valid_trips(spark, output):
    validation.validate_trips(
        make_table_from_dicts(spark, "trips", [make_trip(5, 6), make_trip(5, None)]),
        output,
    )
    validation.validate_trips(
        make_table_from_dicts(
            spark, "trips", [make_trip(), make_trip(), make_trip(leaves=None)]
        ),
        output,
    )
    validated = validation.read_validated(spark, output)
    assert_rows_equal(
        validated.counts().drop("trip_date"),
        [("ok", 1), ("repeat", 1), ("missing_time", 1)],
    )
    assert_rows_equal(
        validated.clean, make_table_from_dicts(spark, "trips", [make_trip()])
    )
    expected_quarantine_df = make_table_from_dicts(
        spark, "trips", [make_trip(), make_trip(leaves=None)]
    )
    assert_rows_equal(validated.quarantine.drop("verdict"), expected_quarantine_df)
    revalidated = validation.validate_trips(validated.clean, output)
    assert_rows_equal(revalidated.counts().drop("trip_date"), [("ok", 1)])


@parametrize_delivery_order
def test_trip_load_is_idempotent_and_preserves_existing_files(spark, output, plan):
    existing_rows = [
        make_trip(),
        make_trip(),
        make_trip(leaves=None),
        make_trip(leaves="02-01 08:00"),
    ]
    new_rows = [
        make_trip(3),
        make_trip(3, leaves=None),
        make_trip(leaves="05-01 08:00:00.5"),
    ]
    lines_a, lines_b = (
        [to_csv_line(r, schemas.TRIPS) for r in rows]
        for rows in (new_rows, existing_rows[:3] + new_rows)
    )
    files = {
        "a": ["header", "1,2", "", *lines_a],
        "b": ["header", "12s" + lines_a[0], *lines_b],
    }
    initial_df = make_table_from_dicts(spark, "trips", existing_rows)
    with stop_at_commit("current", after=1):
        loads.load_trips(make_raw_lines_df(spark, files), output, initial_df)
    files_before = VersionedTable(spark, f"{output}/current").read().inputFiles()
    for batch_df in make_deliveries(spark, files, plan):
        table = loads.load_trips(batch_df, output, initial_df)
    assert_rows_equal(
        table.read().drop("delivered"),
        make_table_from_dicts(spark, "trips", existing_rows + new_rows),
    )
    assert table.read().where("delivered").count() == len(new_rows)
    assert set(files_before) < set(table.read().inputFiles())
    assert_rows_equal(
        read_quarantined_rows(spark, output),
        [("a", 2, "malformed"), ("b", 2, "malformed")],
    )


@parametrize_delivery_order
def test_rating_upsert_keeps_latest_version(spark, output, plan):
    existing_rows = [
        (1, 1, 2.0, 50),
        (1, 1, 4.0, 50),
        (2, 1, 5.0, 50),
        (3, 1, None, 99),
        (4, 1, 1.0, 50),
    ]
    files = {
        "a": [
            "header",
            "1,1,5,49",
            "2,1,3,50",
            "3,1,1.5,1",
            "4,1,4,60",
            "5000000000,1,0.7,1",
        ],
        "b": [
            "header",
            "4,1,2,60",
            "1,1,5.5,99",
            "1,1,5,1715773433000",
            ",1,5,99",
            "1,1,,99",
            "",
        ],
    }
    initial_df = make_table_from_tuples(
        spark, "movie_ratings", " ".join(schemas.MOVIE_RATINGS), existing_rows
    )
    for batch_df in make_deliveries(spark, files, plan):
        table = loads.load_movie_ratings(batch_df, output, initial_df)
    assert_rows_equal(
        table.read().selectExpr("user_id", "rating", "line_id IS NOT NULL"),
        [
            (1, 4.0, False),
            (2, 3.0, True),
            (3, 1.5, True),
            (4, 2.0, True),
            (5 * 10**9, 0.7, True),
        ],
    )
    reasons = ["off_scale", "malformed", "missing_id", "missing_value"]
    assert_rows_equal(
        read_quarantined_rows(spark, output),
        [("b", *row) for row in enumerate(reasons, start=3)],
    )


@parametrize_delivery_order
def test_catalog_upsert_replaces_entire_row_with_latest_record(spark, output, plan):
    existing_rows = [
        ("A", "Old", "Acme"),
        ("B", None, "a"),
        ("B", "b", None),
        ("B", "b", "z"),
    ]
    existing_rows.append(("", "No id", ""))
    files = {
        "a": [
            {"asin": "A", "title": "First", "brand": "Acme"},
            {"asin": 7},
            {"asin": ""},
            {},
            [],
        ],
        "b": [
            {"asin": "A", "title": "Last"},
            {"asin": "7", "price": 2.5, "also_buy": "none"},
        ],
    }
    files = {
        name: [json.dumps(record) for record in records]
        for name, records in files.items()
    }
    initial_df = make_table_from_tuples(
        spark, "products", "product_id title brand", existing_rows
    )
    for batch_df in make_deliveries(spark, files, plan):
        table = loads.load_catalog(batch_df, output, initial_df)
    assert table.read().columns == [*schemas.PRODUCTS, "line_id"]
    assert_rows_equal(
        merges.diff_catalog(initial_df, table.read()),
        [
            ("A", "Last", None, None, "replaced"),
            ("B", "b", "z", None, "kept"),
            ("7", None, None, "2.5", "inserted"),
        ],
    )
    reasons = ["missing_id"] * 3 + ["malformed"]
    assert_rows_equal(
        read_quarantined_rows(spark, output),
        [("a", *row) for row in enumerate(reasons, start=2)],
    )


@parametrize_delivery_order
def test_place_upsert_reports_outcome_and_distance_moved(spark, output, plan):
    def make_place(place_id, lon=0.0, **overrides):
        return {"place_id": place_id, "lat": 0.0, "lon": lon, **overrides}

    existing_rows = [
        make_place(1),
        make_place(2, address=""),
        make_place(3),
        make_place(4, lon=None),
        make_place(5),
    ]
    files = {
        "a": [
            make_place(1, lon=9.0),
            make_place(2, lon=9.0),
            make_place(None),
            make_place(5, seats_count="n/a"),
        ],
        "b": [
            make_place(1, lon=1.0),
            make_place(2),
            make_place(3, geo_data="x"),
            make_place(4),
            make_place(6),
        ],
    }
    files = {
        name: [to_csv_line(row, schemas.PLACES) for row in rows]
        for name, rows in files.items()
    }
    initial_df = make_table_from_dicts(spark, "places", existing_rows)
    for batch_df in make_deliveries(spark, files, plan):
        table = loads.load_places(batch_df, output, initial_df)
    assert_rows_equal(
        merges.diff_places(initial_df, table.read()).select(
            "place_id", "outcome", "moved_km"
        ),
        [
            (1, "updated", 111.194926645),
            (2, "unchanged", None),
            (3, "updated", 0.0),
            (4, "updated", None),
            (5, "unchanged", None),
            (6, "inserted", None),
        ],
    )
    assert_rows_equal(
        read_quarantined_rows(spark, output),
        [("a", 3, "missing_id"), ("a", 4, "malformed")],
    )


def test_json_with_trailing_content_is_quarantined_with_original_line_id(spark, output):
    injection_lines = [
        '{"asin":"A","title":"Bad"},"line":{"line_id":999}',
        '{"asin":"B"},"x":{}',
    ]
    batch_df = make_raw_lines_df(
        spark, {"a": [*injection_lines, '{"asin":"A","title":"Good"}']}
    )
    catalog_df = loads.load_catalog(batch_df, output).read()
    assert_rows_equal(
        catalog_df.select("product_id", "title", "line_id"), [("A", "Good", 3)]
    )
    quarantine_df = (
        VersionedTable(spark, f"{output}/quarantine").read().select("line_id", "reason")
    )
    assert_rows_equal(quarantine_df, [(1, "malformed"), (2, "malformed")])


def test_upsert_writes_only_keys_in_batch(spark, output):
    initial_df = spark.range(50_000).selectExpr(
        "id AS user_id", "1L AS movie_id", "3D AS rating", "1L AS rated_epoch"
    )
    loads.load_movie_ratings(make_raw_lines_df(spark, {}), output, initial_df)
    count_new_rows(output, seen_files := set())
    batch_df = make_raw_lines_df(
        spark, {"a": ["header", *[f"{60 * n},1,4,2" for n in range(1_000)]]}
    )
    ratings_df = loads.load_movie_ratings(batch_df, output).read()
    assert count_new_rows(output, seen_files) == 1_000
    assert_rows_equal(
        ratings_df.groupBy("rating").count(), [(3.0, 50_000 - 834), (4.0, 1_000)]
    )
