import datetime
import json
import math
import random
import statistics
from pathlib import Path

import pytest

from roamrank.jobs.maps import write_heatmap_frames
from roamrank.operators import fleet, stations, trips
from roamrank.plans import trips as queries
from roamrank.plans.shared_sql import VALID_DISTANCE_TRIPS
from roamrank.storage import versions
from tests.support import (
    assert_rows_equal,
    at,
    run_duckdb_query,
    great_circle_km,
    make_table_from_dicts,
    get_sample_dir,
    settings,
    stages_that_run,
    make_trip,
)

METRES_PER_DEGREE = 6_371_000 * math.pi / 180


def test_distance_stats_exclude_round_trips_and_invalid_coordinates(spark, any_size):
    trip_rows = [make_trip(1, 1 + degrees) for degrees in (1, 2, 3, 10)]
    trip_rows += [
        make_trip(1, 1, end_lat=5.0),
        make_trip(None, 2),
        make_trip(start_lat=407.0),
        make_trip(end_lon=None),
    ]
    stats_in_degrees = (10, 4, statistics.stdev([1, 2, 3, 10]), 2.5)
    expected = [(4, *[degrees * METRES_PER_DEGREE for degrees in stats_in_degrees])]
    assert_rows_equal(
        trips.distance_stats(make_table_from_dicts(spark, "trips", trip_rows)), expected
    )


@pytest.mark.parametrize(
    "copies, expected",
    [
        (0, (None, None, None, None)),
        (1, (METRES_PER_DEGREE, METRES_PER_DEGREE, None, METRES_PER_DEGREE)),
        (7, (METRES_PER_DEGREE, METRES_PER_DEGREE, 0.0, METRES_PER_DEGREE)),
    ],
)
def test_distance_stats_handle_empty_and_small_inputs(spark, copies, expected):
    stats_df = trips.distance_stats(
        make_table_from_dicts(spark, "trips", [make_trip()] * copies)
    )
    assert_rows_equal(stats_df, [(copies, *expected)])


def test_quantiles_include_duplicates_and_skip_trips_without_valid_distance(spark):
    trip_rows = [make_trip(1, 2)] * 3 + [
        make_trip(1, 6),
        make_trip(1, 9, "04-01 00:00"),
    ]
    trip_rows += [
        make_trip(1, 50, None),
        make_trip(1, 1),
        make_trip(1, None),
        make_trip(end_lat=math.nan),
    ]
    quantiles_df = trips.approx_distance_quantiles(
        make_table_from_dicts(spark, "trips", trip_rows), percents=(50, 99)
    )
    expected_by_month = {"2024-03": (4, 1, 5), "2024-04": (1, 8, 8), "all": (5, 1, 8)}
    expected = [
        (month, pct, n_trips, degrees * METRES_PER_DEGREE)
        for month, (n_trips, *quantiles) in expected_by_month.items()
        for pct, degrees in zip((50, 99), quantiles)
    ]
    assert_rows_equal(quantiles_df, expected)


def test_approx_quantiles_are_within_rank_error_bound(spark):
    trip_distances = run_duckdb_query(
        f"SELECT strftime(start_time, '%Y-%m') AS month, distance_m FROM {VALID_DISTANCE_TRIPS} "
        "WHERE month IS NOT NULL ORDER BY distance_m",
        get_sample_dir(),
    )
    quantile_rows = queries.approx_trip_distance_quantiles(
        spark, get_sample_dir()
    ).collect()
    assert len(quantile_rows) == 5 * (len({month for month, _ in trip_distances}) + 1)
    for row in quantile_rows:
        distances = [
            metres
            for month, metres in trip_distances
            if row.trip_month in (month, "all")
        ]
        rank = len(distances) * row.pct // 100
        rank_error = len(distances) // 1000
        assert row.n_trips == len(distances)
        assert (
            distances[rank - rank_error - 1] - 1e-6
            <= row.distance_m
            <= distances[rank + rank_error] + 1e-6
        )


def test_validation_assigns_first_matching_status(spark, any_size):
    cases = [
        (make_trip(None, leaves=None), "missing_time"),
        (make_trip(None, arrives="03-06 07:00"), "stop_before_start"),
        *[(make_trip(end=None, start_lat=None), "missing_station")] * 2,
        (make_trip(start_lat=None), "bad_coordinates"),
        (make_trip(end_lat=0.0, end_lon=0.0), "bad_coordinates"),
        (make_trip(arrives="03-06 08:00"), "ok"),
        (make_trip(), "ok"),
        *[(make_trip(), "repeat")] * 11,
    ]
    validated_df = trips.with_validation_status(
        make_table_from_dicts(spark, "trips", [row for row, _ in cases])
    )
    expected = [
        [(row | {"verdict": status}).get(name) for name in validated_df.columns]
        for row, status in cases
    ]
    assert_rows_equal(validated_df, expected)


@pytest.mark.parametrize("day, mean", [("date", 3.0), ("day_of_month", 6.0)])
def test_daily_means_count_active_days_only(spark, day, mean):
    trip_rows = [make_trip(1, 1, "02-01 08:00", "02-01 09:00")] * 2
    trip_rows += [make_trip(1, 1, "03-01 08:00", "03-01 09:00")] * 4
    trip_rows += [make_trip(1, 1, None, None), make_trip(2, 3), make_trip(None, None)]
    assert_rows_equal(
        stations.compute_daily_means(
            make_table_from_dicts(spark, "trips", trip_rows), day
        ),
        [(1, mean, mean)],
    )


def test_trip_ending_after_midnight_uses_start_weekday_and_month(spark):
    trip_rows = [
        make_trip(2, 1, "01-31 23:50", "02-01 00:10"),
        make_trip(1, None, "01-31 01:00", "01-31 07:00"),
    ]
    assert_rows_equal(
        stations.roll_up_monthly_traffic(
            stations.compute_base_counts(
                make_table_from_dicts(spark, "trips", trip_rows)
            )
        ),
        [
            ("2024-01", "daily", 1, "all", 1.0, 1.0),
            ("2024-01", "wednesday", 1, "night", 1.0, 1.0),
            ("2024-01", "time_of_day", 1, "night", 1.0, 1.0),
            ("2024-01", "time_of_day", 2, "evening", 1.0, None),
            ("2024-01", "time_of_day", None, "morning", None, 1.0),
        ],
    )


def test_heatmap_frames_include_all_valid_locations(spark, output):
    trip_rows = [
        make_trip(),
        make_trip(start_lat=407.0),
        make_trip(leaves=None, start_lat=1.5),
        make_trip(None),
    ]
    trip_rows.append(make_trip(3, leaves="03-06 20:00"))
    points_df = write_heatmap_frames(
        make_table_from_dicts(spark, "trips", trip_rows), output
    )
    expected = [("morning", 1, lat, 10.0, 2.0) for lat in (1.0, 1.5)]
    assert_rows_equal(points_df, [*expected, ("evening", 3, 3.0, 10.0, 1.0)])
    frames_dir = Path(versions.get_current_version(spark, output).folder)
    assert len(list(frames_dir.glob("time_of_day=*"))) == 2
    (evening_record,) = map(
        json.loads, map(Path.read_text, frames_dir.glob("time_of_day=evening/*.json"))
    )
    assert evening_record == {
        "frame_index": 3,
        "station_id": 3,
        "point": [3.0, 10.0, 1.0],
    }


def test_daily_counts_group_by_day_of_month_across_months(spark):
    trips_df = make_table_from_dicts(
        spark,
        "trips",
        [make_trip(1, 2, f"{month}-06 08:00", None) for month in ("02", "03")],
    )
    counts_df = stations.count_daily_trips(trips_df, "day_of_month").select(
        "side", "day_of_month", "n_trips"
    )
    assert_rows_equal(counts_df, [("start", 6, 2)])


def test_hourly_usage_merges_overlapping_trips_per_bike(spark, any_size):
    intervals = [
        (1, "01:30", "02:00"),
        (1, "01:30", "02:00"),
        (1, "01:45", "04:00:00.5"),
    ]
    intervals += [(2, "01:00", "01:10"), (2, "01:10", "01:30"), (3, "03:59", "04:00")]
    intervals += [(None, "05:00", "06:00"), (4, "05:00", "05:00")]
    trip_rows = [
        make_trip(1, 2, f"03-10 {start}", f"03-10 {stop}", bike_id=bike)
        for bike, start, stop in intervals
    ]
    expected = [(2, 1, 3600.0), (1, 1, 3600.0), (2, 2, 3660.0), (1, 1, 0.5)]
    assert_rows_equal(
        fleet.hourly_usage(make_table_from_dicts(spark, "trips", trip_rows)),
        [(at(f"03-10 0{hour}:00"), *row) for hour, row in enumerate(expected, start=1)],
    )


def test_hourly_usage_scales_task_count_with_input_size(spark, monkeypatch):
    monkeypatch.setattr("roamrank.scaling.ordered.MAX_ROWS_PER_PIECE", 1_000)
    start_expr = (
        "TIMESTAMP_NTZ '2024-03-06 08:00:00' + make_dt_interval(0, 0, 0, id / 2)"
    )
    trips_df = spark.range(6_000).selectExpr(
        "id AS bike_id",
        f"{start_expr} AS start_time",
        f"{start_expr} + INTERVAL 5 SECONDS AS stop_time",
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}), stages_that_run(
        spark
    ) as stages:
        assert_rows_equal(
            fleet.hourly_usage(trips_df), [(at("03-06 08:00"), 6_000, 10, 30_000.0)]
        )
    buffering_stages = [stage for stage in stages if stage.peakExecutionMemory()]
    assert (
        max(stage.shuffleReadRecords() / stage.numTasks() for stage in buffering_stages)
        <= 1_000
    )


def test_hourly_usage_limits_rescans_and_intermediate_writes(spark):
    start_expr = (
        "TIMESTAMP_NTZ '2024-03-06 08:00:00' + make_dt_interval(0, 0, 0, 2 * id)"
    )
    trips_df = spark.range(3_600).selectExpr(
        "id % 50 AS bike_id",
        f"{start_expr} AS start_time",
        f"{start_expr} + INTERVAL 1 SECOND AS stop_time",
    )
    with stages_that_run(spark) as stages:
        usage_rows = fleet.hourly_usage(trips_df).collect()
    assert_rows_equal(
        usage_rows, [(at(f"03-06 0{hour}:00"), 50, 1, 1_800.0) for hour in (8, 9)]
    )
    assert sum(stage.inputRecords() for stage in stages) <= 4 * 3_600
    assert sum(stage.outputRecords() for stage in stages) <= 3_600


@pytest.mark.parametrize("rows_per_task", [1_000_000, 300])
def test_hourly_usage_handles_skewed_bike_id_and_invalid_trips(
    spark, monkeypatch, rows_per_task
):
    monkeypatch.setattr("roamrank.scaling.ordered.MAX_ROWS_PER_PIECE", rows_per_task)
    rng = random.Random(4)
    intervals = [
        (rng.randrange(40), rng.randrange(300), rng.randrange(-2, 25))
        for _ in range(200)
    ]
    intervals += [(7, 130, 5)] * 250 + [
        (7, 135, 5),
        (8, 0, 400),
        (None, 10, 600),
        (50, 700, 0),
    ]
    bikes_by_minute = [set() for _ in range(720)]
    trip_rows = [make_trip(leaves=None), make_trip(arrives=None)]
    for bike, start_minute, duration in intervals:
        start_time, stop_time = (
            at("03-06") + datetime.timedelta(minutes=start_minute + n)
            for n in (0, duration)
        )
        trip_rows.append(
            make_trip(start_time=start_time, stop_time=stop_time, bike_id=bike)
        )
        for minute in range(start_minute, start_minute + duration):
            bikes_by_minute[minute] |= {bike} - {None}
    expected = []
    for hour in range(12):
        bike_sets = bikes_by_minute[60 * hour : 60 * hour + 60]
        if any(active_counts := [len(bikes) for bikes in bike_sets]):
            metrics = (
                len(set().union(*bike_sets)),
                max(active_counts),
                60.0 * sum(active_counts),
            )
            expected.append((at(f"03-06 {hour:02d}:00"), *metrics))
    assert_rows_equal(
        fleet.hourly_usage(make_table_from_dicts(spark, "trips", trip_rows)), expected
    )
    assert_rows_equal(
        fleet.hourly_usage(make_table_from_dicts(spark, "trips", trip_rows[:2])), []
    )


def test_station_directory_tracks_return_to_previous_location(spark):
    history = [
        ("03-01 08:00", 1.0, "Old"),
        ("03-02 08:00", 1.5, None),
        ("03-03 08:00", 1.0, "b"),
        ("03-03 08:00", 1.0, "Z"),
        ("03-04 08:00", 1.0, None),
        ("03-05 08:00", 407.0, "Nowhere"),
    ]
    trip_rows = [
        make_trip(1, None, t, start_lat=lat, start_station_name=name)
        for t, lat, name in history
    ]
    assert_rows_equal(
        stations.build_station_directory(
            make_table_from_dicts(spark, "trips", trip_rows)
        ),
        [
            (1, 1.0, 10.0, "Z", 4, at("03-01 08:00"), at("03-04 08:00"), True),
            (1, 1.5, 10.0, None, 1, at("03-02 08:00"), at("03-02 08:00"), False),
        ],
    )


def test_snapping_finds_nearest_station_at_any_distance(spark, any_size):
    rng = random.Random(8)
    station_locations = [
        (n % 70, rng.gauss(40, 0.01), rng.gauss(-74, 0.01)) for n in range(80)
    ]
    station_locations += [(99, *station_locations[0][1:])]
    query_points = [
        (rng.gauss(40, sigma), rng.gauss(-74, sigma))
        for sigma in (0.01, 10)
        for _ in range(25)
    ]
    query_points += [(0.0, 0.0), station_locations[0][1:]]
    trip_rows = [
        make_trip(n, None, start_lat=lat, start_lon=lon, end_lat=None)
        for n, lat, lon in station_locations
    ]
    trip_rows += [
        make_trip(None, None, **dict(zip(trips.COORDINATE_COLUMNS, point * 2)))
        for point in query_points
    ]
    expected = []
    for point in query_points:
        distance_km, station_id = min(
            (great_circle_km(*point, lat, lon), n) for n, lat, lon in station_locations
        )
        expected.append((*point, 2, station_id, distance_km * 1000))
    assert_rows_equal(
        stations.snap_to_stations(make_table_from_dicts(spark, "trips", trip_rows)),
        expected,
    )


def test_snapping_preserves_points_when_no_stations_exist(spark):
    snapped_df = stations.snap_to_stations(
        make_table_from_dicts(spark, "trips", [make_trip(None, None)])
    )
    assert_rows_equal(snapped_df, [(0.0, 10.0, 2, None, None)])


def test_daily_imbalance_nets_simultaneous_starts_and_ends(spark, any_size):
    trip_rows = [make_trip(1, None, "03-06 08:00")] * 3 + [
        make_trip(None, 1, arrives="03-06 08:00")
    ] * 2
    trip_rows += [
        make_trip(None, 1, arrives=f"03-06 09:0{minute}") for minute in range(4)
    ]
    expected = [(1, datetime.date(2024, 3, 6), 3, 6, 1, 3)]
    assert_rows_equal(
        fleet.daily_imbalance(make_table_from_dicts(spark, "trips", trip_rows)),
        expected,
    )


def test_relocation_requires_two_distinct_non_null_stations(spark, any_size):
    trip_rows = [
        *[make_trip(1, 2, "03-06 08:00", None)] * 2,
        make_trip(3, None, "03-07 08:00"),
        make_trip(4, 5, "03-08 08:00"),
        make_trip(5, 6, "03-09 08:00"),
        make_trip(9, 9, None),
        make_trip(9, 9, bike_id=2),
        make_trip(9, 9, bike_id=None),
    ]
    relocations_df = fleet.bike_relocations(
        make_table_from_dicts(spark, "trips", trip_rows)
    )
    assert_rows_equal(relocations_df, [(1, 2, 3, None, at("03-07 08:00"))])


def test_route_share_denominator_includes_routes_outside_top_k(spark, any_size):
    trip_rows = [make_trip(1, 4, trip_duration=seconds) for seconds in (10, 21, None)]
    trip_rows += [make_trip(1, 3), make_trip(1, 2), make_trip(1, 1)]
    routes_df = fleet.top_routes(make_table_from_dicts(spark, "trips", trip_rows), k=2)
    assert_rows_equal(routes_df, [(1, 1, 4, 3, 0.6, 15.5), (1, 2, 2, 1, 0.2, None)])
