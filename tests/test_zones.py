import json
import math
import random
from pathlib import Path

import pytest

from roamrank.jobs.maps import write_choropleth_layer
from roamrank.operators import zone_traffic
from roamrank.operators.zones import ZoneGrid, deduplicate_zones
from roamrank.storage import versions
from roamrank.storage.scratch import materialize
from tests.support import (
    assert_rows_equal,
    make_table_from_dicts,
    plans_that_run,
    make_table_from_tuples,
    make_trip,
)


def make_square_ring(west, south, size):
    east, north = west + size, south + size
    return [[west, south], [east, south], [east, north], [west, north], [west, south]]


ZONE_FEATURES = [
    ("Donut", [[make_square_ring(0, 0, 10), make_square_ring(2, 2, 2)]]),
    ("Overlap", [[make_square_ring(8, 8, 4)]]),
    ("Islands", [[make_square_ring(20, 0, 2)], [make_square_ring(30, 0, 2)[::-1]]]),
    ("Diamond", [[[[42, 0], [44, 2], [42, 4], [40, 2], [42, 0]]]]),
    ("Donut", [[make_square_ring(11, 11, 2)]]),
    ("Unused", [[make_square_ring(-9, -9, 1)]]),
]


def make_zones_df(spark, features):
    rows = [
        (
            feature_no,
            name,
            json.dumps({"type": "MultiPolygon", "coordinates": polygons}),
        )
        for feature_no, (name, polygons) in enumerate(features, start=1)
    ]
    return make_table_from_tuples(
        spark, "zones", "feature_no zone_name geometry_json", rows
    )


def assert_zone_assignments(spark, zones_df, cases):
    points_df = spark.createDataFrame(list(cases), "lon double, lat double")
    expected = [(*point, name) for point, name in cases.items()]
    assert_rows_equal(ZoneGrid.build(zones_df).locate(points_df), expected)


def test_zone_lookup_uses_first_feature_strictly_containing_point(spark, any_size):
    inside = {
        (1.0, 1.0): "Donut",
        (1.0, 2.0): "Donut",
        (9.0, 9.0): "Donut",
        (12.5, 12.5): "Donut",
        (10.0, 9.0): "Overlap",
        (11.5, 11.5): "Overlap",
        (21.0, 1.0): "Islands",
        (31.0, 1.0): "Islands",
        (41.0, 2.0): "Diamond",
    }
    on_edges = [
        (0.0, 5.0),
        (5.0, 0.0),
        (5.0, 10.0),
        (2.0, 3.0),
        (3.0, 4.0),
        (43.0, 1.0),
    ]
    on_vertices = [(0.0, 0.0), (0.0, 10.0), (2.0, 2.0), (42.0, 4.0), (40.0, 2.0)]
    outside = [(3.0, 3.0), (25.0, 1.0), (41.0, 4.0), (41.0, 0.0), (39.0, 2.0)]
    invalid = [
        (None, 1.0),
        (1.0, None),
        (math.nan, 1.0),
        (1.0, math.inf),
        (1e300, -1e300),
    ]
    cases = inside | dict.fromkeys(on_edges + on_vertices + outside + invalid)
    assert_zone_assignments(spark, make_zones_df(spark, ZONE_FEATURES), cases)


def test_zone_lookup_with_many_vertices_matches_radius_check(spark):
    def make_circle_ring(radius):
        angles = [2 * math.pi * (step % 3000) / 3000 for step in range(3001)]
        return [
            [radius * math.cos(angle), radius * math.sin(angle)] for angle in angles
        ]

    rng = random.Random(7)
    points = [(rng.uniform(-3, 3), rng.uniform(-3, 3)) for _ in range(500)]
    cases = {point: "Ring" if 1 < math.hypot(*point) < 2 else None for point in points}
    assert_zone_assignments(
        spark,
        make_zones_df(spark, [("Ring", [[make_circle_ring(2), make_circle_ring(1)]])]),
        cases,
    )


def test_deduplicate_zones_keeps_original_priority_and_latest_geometry(spark):
    cases = {(1.0, 1.0): None, (9.0, 9.0): "Overlap", (11.5, 11.5): "Donut"}
    assert_zone_assignments(
        spark, deduplicate_zones(make_zones_df(spark, ZONE_FEATURES)), cases
    )


@pytest.fixture(scope="module")
def totals(spark):
    def make_trip_between(start_lon, end_lon, start=1):
        return make_trip(start, 1, start_lat=1.0, start_lon=start_lon, end_lon=end_lon)

    trip_rows = [
        make_trip_between(1.0, 1.0),
        make_trip_between(21.0, 1.0),
        make_trip_between(21.0, 99.0),
        make_trip_between(1.0, 1.0, start=None),
    ]
    grid = ZoneGrid.build(make_zones_df(spark, ZONE_FEATURES))
    return zone_traffic.compute_zone_totals(
        make_table_from_dicts(spark, "trips", trip_rows), grid
    )


def test_zone_balance_includes_unused_start_only_and_null_zones(spark, totals):
    expected = [("Donut", 1, 3, 4, 2), ("Islands", 2, 0, 2, -2), (None, 1, 1, 2, 0)]
    expected += [(name, 0, 0, 0, 0) for name in ("Overlap", "Diamond", "Unused")]
    assert_rows_equal(
        zone_traffic.compute_zone_balance(totals, make_zones_df(spark, ZONE_FEATURES)),
        expected,
    )


def test_total_ranking_includes_only_named_zones_with_starts_and_ends(totals):
    assert_rows_equal(
        zone_traffic.rank_busiest_zones(totals),
        [
            ("starts", 1, "Islands", 2),
            ("starts", 2, "Donut", 1),
            ("starts", 3, None, 1),
            ("ends", 1, "Donut", 3),
            ("ends", 2, None, 1),
            ("total", 1, "Donut", 4),
        ],
    )


def test_choropleth_layer_writes_each_feature_with_its_zone_total(
    spark, totals, output
):
    layer_rows = write_choropleth_layer(
        totals, make_zones_df(spark, ZONE_FEATURES), output
    ).collect()
    assert sorted(row.feature_no for row in layer_rows) == [1, 5]
    for row in layer_rows:
        assert json.loads(row.feature_json) == {
            "type": "Feature",
            "properties": {"zone": "Donut", "count": 4},
            "geometry": {
                "type": "MultiPolygon",
                "coordinates": ZONE_FEATURES[row.feature_no - 1][1],
            },
        }
    part_files = Path(versions.get_current_version(spark, output).folder).glob("part-*")
    written_lines = [
        line for part_file in part_files for line in part_file.read_text().splitlines()
    ]
    assert sorted(written_lines) == sorted(row.feature_json for row in layer_rows)


def test_flow_matrix_scans_trips_once(spark, as_if_large):
    geometry_json = json.dumps(
        {"type": "Polygon", "coordinates": [make_square_ring(9, 0, 1.5)]}
    )
    zones_df = make_table_from_tuples(
        spark, "zones", "feature_no zone_name geometry_json", [(1, "A", geometry_json)]
    )
    grid = ZoneGrid.build(zones_df)
    trips_df = materialize(
        make_table_from_dicts(spark, "trips", [make_trip(1, 2)] * 50)
    )
    with plans_that_run(spark, (plans := []).append):
        flows_df = zone_traffic.build_flow_matrix(trips_df.where("bike_id > 0"), grid)
        assert_rows_equal(flows_df.drop("mean_m"), [("A", None, 50, 1.0)])
    assert sum(plan.count("Filter (isnotnull(bike_id") for plan in plans) == 1
