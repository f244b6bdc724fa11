"""Readers and writers. The damaged lines in this module are made up for the tests."""

import csv
import json
from pathlib import Path

import pytest

from roamrank.sources import geojson, inference, lines, readers, schemas, sinks
from roamrank.storage import versions
from tests.support import assert_rows_equal, at, make_raw_lines_df, settings

SMALL_SCHEMA = {"id": "int", "name": "string", "size": "double"}
EDGE_CASE_TITLES = [
    None,
    " ",
    "  padded\t",
    'a "quoted", title',
    '"',
    '""',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "two\r\nlines",
    "return\r",
    "\n",
    "#hash",
    "NULL",
    "Кафе 🚲",
    "long " * 5000,
]


def test_csv_parser_preserves_parseable_fields(spark):
    cases = {
        "1,plain,2.5": (1, "plain", 2.5, False),
        '"2","a ""b"", c","3"': (2, 'a "b", c', 3.0, False),
        "3, Кафе \\,": (3, " Кафе \\", None, False),
        '4,"",""': (4, None, None, False),
        "5,NULL,1": (5, "NULL", 1.0, False),
        "6,short": (6, "short", None, True),
        "7,long,1,": (7, "long", 1.0, True),
        "99999999999,big,1": (None, "big", 1.0, True),
        "9,bad,1.5E": (9, "bad", None, True),
        "#10,hash,1": (None, "hash", 1.0, True),
        ",,": (None, None, None, False),
        " ": (None, None, None, True),
    }
    raw_df = make_raw_lines_df(spark, {"a.csv": [*cases, ""]})
    parsed_df = lines.parse_csv_lines(raw_df, SMALL_SCHEMA, header=False)
    expected = [(line, *values) for line, values in cases.items()]
    assert_rows_equal(
        parsed_df.select("raw_line", *SMALL_SCHEMA, "malformed"), expected
    )


def test_csv_parser_flags_invalid_quoting_as_malformed(spark):
    raw_df = make_raw_lines_df(
        spark, {"a.csv": ['1,"a"b,2', '1,a,"2', '1,a"b,2', '1,"' + "x" * 99_999]}
    )
    parsed_df = lines.parse_csv_lines(raw_df, SMALL_SCHEMA, header=False)
    assert_rows_equal(parsed_df.select("malformed"), [(True,)] * 4)


def test_csv_parser_skips_headers_and_applies_null_marker(spark):
    raw_df = make_raw_lines_df(
        spark, {"a": ["h", 'NULL,"NULL",'], "b": ["1,first,1", '2,"",""']}
    )
    parsed_df = lines.parse_csv_lines(
        raw_df, SMALL_SCHEMA, header=True, null_text="NULL"
    )
    expected = [(None, None, None, False), (2, None, None, False)]
    assert_rows_equal(parsed_df.select(*SMALL_SCHEMA, "malformed"), expected)


def test_catalog_parser_matches_fields_by_name_and_preserves_raw_json(spark):
    unparseable = (None, None, None, True)
    cases = {
        '{"price":1.50,"asin":"A","details":{"asin":"B"}}': ("A", "1.50", None, False),
        '{"asin":"\\u00e9\\n","price":[1,  "\\u00e9"]}': (
            "é\n",
            '[1,  "\\u00e9"]',
            None,
            False,
        ),
        '{"asin":"Я","price":{"я": 1e3},"also_buy":[]}': ("Я", '{"я": 1e3}', [], False),
        ' {"asin":"","also_buy":["B",null,"B"]} ': ("", None, ["B", None, "B"], False),
        '{"also_buy":"none","asin":"A"}': ("A", None, None, True),
        '{"also_buy":{"asin":"B"},"price":"1"}': (None, "1", None, True),
        '{"also_viewed":"","asin":"A"}': ("A", None, None, True),
        '{"ASIN":"A","product_id":"A","also_buy":null}': (None, None, None, False),
        "{}": (None, None, None, False),
        '{"asin":"A","price":"$1"': unparseable,
        '{"asin":"A","details":{}': unparseable,
        '{"asin":"A"}{"asin":"B"}': unparseable,
        '{"asin":"A",}': unparseable,
        '{"asin":"A"},"x":{}': unparseable,
        '{"asin":"A"},{"asin":"B"}': unparseable,
        '{"asin":"A"}]}': unparseable,
        '{"asin":"A"},"reached":true}': unparseable,
        '{"asin":"A"},"line":{"line_id":999,"raw_line":"forged"}': unparseable,
        '[{"asin":"A"}]': unparseable,
        "{'asin':'A'}": unparseable,
        "null": unparseable,
        " ": unparseable,
    }
    parsed_df = lines.parse_catalog_lines(
        make_raw_lines_df(spark, {"a.json": [*cases, ""]})
    )
    assert_rows_equal(
        parsed_df.select("raw_line", "product_id", "price", "also_buy", "malformed"),
        [(line, *values) for line, values in cases.items()],
    )
    assert parsed_df.where("malformed").count() == sum(
        values[-1] for values in cases.values()
    )


def test_schema_is_inferred_per_file(spark):
    raw_df = make_raw_lines_df(
        spark,
        {
            "a": ['id,"the, score",note', "1,4", "", '"-2",5,,surplus'],
            "b": ["id,score,", "3000000000,4.0,1", "2,3,n/a"],
            "c": ["id", "9" * 20],
            "d": ["", "1,2"],
        },
    )
    assert_rows_equal(
        inference.infer_file_schemas(raw_df),
        [
            ("a", 1, "id", "int", 2),
            ("a", 2, "the, score", "int", 2),
            ("a", 3, "note", "string", 0),
            ("b", 1, "id", "bigint", 2),
            ("b", 2, "score", "double", 2),
            ("b", 3, "", "string", 2),
            ("c", 1, "id", "double", 1),
        ],
    )
    typed_df = inference.read_inferred(raw_df, "a")
    assert typed_df.dtypes == [("id", "int"), ("the, score", "int"), ("note", "string")]
    assert_rows_equal(typed_df, [(1, 4, None), (-2, 5, None)])


def test_lines_are_numbered_across_file_splits(spark, tmp_path):
    lines_by_file = {
        "a.csv": [f"a{n}" if n % 7 else "" for n in range(1, 401)],
        "b.csv": ["b1", "b2"],
    }
    for name, content in lines_by_file.items():
        (tmp_path / name).write_text("\n".join(content) + "\n")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        actual_df = lines.read_lines(spark, str(tmp_path)).drop("file_name")
        assert_rows_equal(
            actual_df, make_raw_lines_df(spark, lines_by_file).drop("file_name")
        )


def test_trip_reader_preserves_wall_clock_timestamps(spark, tmp_path):
    (tmp_path / "trips.csv").write_text(
        '"tripduration","starttime"\n'
        '60,"2024-03-10 02:30:00.6790",2024-03-10 02:31:00,NULL,"A ""B""",1,2,'
        "5000000000,,3,4,9,,,0\n"
    )
    row = readers.read_input(spark, str(tmp_path / "trips.csv"), "trips").first()
    assert row[:5] == (60, at("03-10 02:30:00.679"), at("03-10 02:31"), None, 'A "B"')
    assert (row.end_station_id, row.end_station_name) == (5_000_000_000, None)


def test_read_csv_infers_column_names_and_types(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "small,large,score,note\n1,5000000000,4.5,7\n2,3,4,x\n"
    )
    dtypes = readers.read_csv(spark, str(tmp_path)).dtypes
    assert dtypes == [
        ("small", "int"),
        ("large", "bigint"),
        ("score", "double"),
        ("note", "string"),
    ]


def test_enforce_schema_validates_columns_and_widens_types(spark):
    input_df = spark.createDataFrame(
        [("g", 1, "t")], "genres string, movie_id int, title string"
    )
    assert schemas.enforce_schema(input_df, "movies").dtypes == list(
        schemas.MOVIES.items()
    )
    with pytest.raises(
        schemas.SchemaError, match="movie_id is string.*genres is missing"
    ):
        schemas.enforce_schema(
            input_df.selectExpr("title", "title AS movie_id"), "movies"
        )


@pytest.mark.parametrize(
    "location, expected",
    [
        ("/data/trips", ("parquet", "/data/trips")),
        ("/data/*.CSV.gz", ("csv", "/data/*.CSV.gz")),
        ("zones.geojson", ("geojson", "zones.geojson")),
        ("json::file:/data/crawl", ("json", "file:/data/crawl")),
    ],
)
def test_format_is_detected_from_prefix_or_extension(location, expected):
    assert readers.parse_input_location(location) == expected


def test_feature_collection_is_parsed_into_numbered_shapes(spark, tmp_path):
    ring = [[0, 0], [4, 0], [4, 3.5], [0, 0]]
    geometries = [
        {"coordinates": [ring], "type": "Polygon"},
        {"type": "MultiPolygon", "coordinates": [[ring]]},
        {"type": "Point", "coordinates": [1, 2]},
    ]
    features = [
        {"properties": {"n": 1, "zone": "Same"}, "geometry": g} for g in geometries
    ]
    path = tmp_path / "zones.geojson"
    path.write_text(
        json.dumps({"type": "FeatureCollection", "features": features}, indent=2)
    )
    shapes_df = geojson.parse_zone_shapes(readers.read_input(spark, str(path), "zones"))
    polygon_rows = [
        (feature_no, "Same", [[ring]], (0, 0, 4, 3.5)) for feature_no in (1, 2)
    ]
    assert_rows_equal(shapes_df, [*polygon_rows, (3, "Same", None, (None,) * 4)])


@pytest.mark.parametrize("single_file", [False, True])
def test_csv_export_round_trips_with_spark_and_stdlib_readers(
    spark, output, single_file
):
    rows = [(float(i), title) for i, title in enumerate(EDGE_CASE_TITLES)]
    df = spark.createDataFrame(rows, "rating double, title string")
    sinks.export_csv(df.limit(1), output)
    Path(output, "notes.txt").write_text("keep")
    folder = sinks.export_csv(df, output, single_file)
    assert versions.get_current_version(spark, output).folder == folder
    assert f"{output}/{Path(output, sinks.LATEST_FILE).read_text()}" == folder
    assert Path(output, "notes.txt").read_text() == "keep"
    assert_rows_equal(sinks.read_csv_export(spark, folder, dict(df.dtypes)), rows)

    part_files = list(Path(folder).glob("*.csv"))
    records = []
    assert len(part_files) == 1 or not single_file
    for part_file in part_files:
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            header, *data_rows = csv.reader(csv_file)
        assert header == ["rating", "title"]
        records += [(float(rating), title or None) for rating, title in data_rows]
    assert_rows_equal(records, rows)


def test_csv_report_refuses_to_overwrite_directory(spark, tmp_path):
    with pytest.raises(IsADirectoryError):
        sinks.write_csv_report(spark.range(1), str(tmp_path), ["id"])
