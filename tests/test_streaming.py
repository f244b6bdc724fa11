"""Streaming recovery tests: each job is interrupted during its second micro-batch and restarted."""

import datetime
import json
import math
import statistics
from collections import Counter

import numpy as np
import pytest

from roamrank.jobs import models
from roamrank.plans import loads_sql, streams
from roamrank.sources import schemas
from roamrank.storage.table import VersionedTable
from roamrank.streaming import model_refresh, ratings, runtime, trips
from tests.support import (
    assert_rows_equal,
    at,
    run_duckdb_query,
    make_table_from_dicts,
    make_raw_lines_df,
    count_new_rows,
    get_sample_dir,
    stop_at_commit,
    make_table_from_tuples,
    make_trip,
)

MARCH_6 = datetime.date(2024, 3, 6)
MARCH_20 = datetime.date(2024, 3, 20)
METRES_PER_DEGREE = 6_371_000 * math.pi / 180


@pytest.fixture
def run_with_a_stop(spark, tmp_path, output):
    def run(job, table_name, batches, *static_dfs, stop_at="result"):
        landing_dir = str(tmp_path / "landing")

        def process_available_files():
            job(
                runtime.read_parquet_stream(spark, landing_dir, table_name),
                *static_dfs,
                output,
            ).awaitTermination()

        for batch_index, batch_df in enumerate(batches):
            batch_df.coalesce(1).write.mode("append").parquet(landing_dir)
            if batch_index == 1:
                with stop_at_commit(stop_at):
                    process_available_files()
            process_available_files()
            assert runtime.get_result_table(spark, output).exists()
        return runtime.get_result_table(spark, output).read()

    return run


@pytest.fixture
def trip_batches(spark):
    """Return two batches; the second is two weeks late, with a duplicate trip and a new station."""
    batches = [
        [make_trip(1, 2), make_trip(1, 2, "03-20 23:55", None), make_trip(None, None)],
        [
            make_trip(1, 2),
            make_trip(1, 4),
            make_trip(1, 4, bike_id=None),
            make_trip(1, 4, bike_id=None),
        ],
    ]
    return [make_table_from_dicts(spark, "trips", rows) for rows in batches]


def test_late_arriving_trips_update_station_counts(run_with_a_stop, trip_batches):
    assert_rows_equal(
        run_with_a_stop(trips.station_traffic, "trips", trip_batches),
        [
            (1, MARCH_6, "morning", 5, 0),
            (2, MARCH_6, "morning", 0, 2),
            (4, MARCH_6, "morning", 0, 3),
            (1, MARCH_20, "evening", 1, 0),
        ],
    )


def test_new_locations_in_later_batches_are_assigned_zones(
    spark, run_with_a_stop, trip_batches
):
    geometry = {"type": "Polygon", "coordinates": [[[9, 3], [11, 3], [10, 5], [9, 3]]]}
    zones_df = make_table_from_tuples(
        spark, "zones", " ".join(schemas.ZONES), [(1, "North", json.dumps(geometry))]
    )
    assert_rows_equal(
        run_with_a_stop(trips.zone_traffic, "trips", trip_batches, zones_df),
        [
            (None, at("03-06 08:00"), 6, 3),
            ("North", at("03-06 08:00"), 0, 3),
            (None, at("03-20 23:00"), 1, 0),
        ],
    )


@pytest.mark.parametrize("stop_at", ["result", "counted"])
def test_distance_stats_deduplicate_redelivered_trips(
    run_with_a_stop, trip_batches, stop_at
):
    distances_m = [degrees * METRES_PER_DEGREE for degrees in (1, 3, 3)]
    assert_rows_equal(
        run_with_a_stop(trips.distance_stats, "trips", trip_batches, stop_at=stop_at),
        [
            (
                MARCH_6,
                3,
                max(distances_m),
                statistics.mean(distances_m),
                statistics.stdev(distances_m),
            ),
            (MARCH_20, 1, METRES_PER_DEGREE, METRES_PER_DEGREE, None),
        ],
    )


@pytest.mark.parametrize("stop_at", ["totals", "history", "result"])
def test_leaderboard_uses_latest_rating_per_user_and_movie(
    spark, run_with_a_stop, stop_at
):
    first_batch = [(user, movie, 3.0, 50) for user in range(11) for movie in (1, 2)]
    first_batch += [(user, 3, 5.0, 50) for user in range(10)]
    newer = (0, 1, 1.0, 60)
    stale = (1, 1, 5.0, 40)
    same_timestamp = (0, 2, 4.0, 50)
    second_batch = [
        newer,
        stale,
        same_timestamp,
        (1, 2, None, 99),
        (0, 3, 5.0, 60),
        (11, 2, 2.0, 1),
    ]
    columns = " ".join(schemas.MOVIE_RATINGS)
    batches = [
        make_table_from_tuples(spark, "movie_ratings", columns, rows)
        for rows in (first_batch, second_batch)
    ]
    movies_df = make_table_from_tuples(
        spark, "movies", "movie_id genres", [(n, "Drama|Crime") for n in (1, 2, 3)]
    )
    job = ratings.genre_leaderboard
    assert_rows_equal(
        run_with_a_stop(job, "movie_ratings", batches, movies_df, stop_at=stop_at),
        [("Drama", 1, 2, None, 12, 3.0), ("Drama", 2, 1, None, 11, 31 / 11)],
    )


def test_low_rating_feed_deduplicates_ratings(spark, run_with_a_stop):
    low_ratings = [
        ("A", "r", 1.0, 1_700_000_000),
        ("A", None, 2.0, None),
        ("X", "r", 2.0, -5),
    ]
    ignored_ratings = [("A", "r", 3.0, 1), ("", "r", 1.0, 1), ("A", "r", None, 1)]
    columns = " ".join(schemas.PRODUCT_RATINGS)
    batches = [
        make_table_from_tuples(spark, "product_ratings", columns, rows)
        for rows in (low_ratings[:2] * 2, low_ratings, ignored_ratings)
    ]
    catalog_df = make_table_from_tuples(
        spark, "products", "product_id title", [("A", ""), ("A", "b"), ("A", "C")]
    )
    assert_rows_equal(
        run_with_a_stop(
            ratings.low_rating_feed, "product_ratings", batches, catalog_df
        ),
        [(*row, title) for row, title in zip(low_ratings, ["C", "C", None])],
    )


@pytest.mark.parametrize("files", [1, 6])
def test_backfill_runs_in_batches_and_resumes_after_interruption(
    spark, tmp_path, output, files
):
    trips_df = make_table_from_dicts(spark, "trips", [make_trip()] * 6).coalesce(1)
    trips_df.write.option("maxRecordsPerFile", 6 // files).parquet(
        f"{tmp_path}/trips.parquet"
    )
    with stop_at_commit("result", after=1):
        streams.stream_station_traffic(spark, str(tmp_path), output)
    assert_rows_equal(
        runtime.get_result_table(spark, output).read().select(*trips.COUNT_COLUMNS),
        [(2, 0), (0, 2)],
    )
    resumed_df = streams.stream_station_traffic(spark, str(tmp_path), output)
    assert_rows_equal(resumed_df.select(*trips.COUNT_COLUMNS), [(6, 0), (0, 6)])


@pytest.mark.parametrize("stop_at", ["result", "ratings"])
def test_model_refresh_is_independent_of_restarts_and_batching(
    spark, run_with_a_stop, tmp_path, stop_at
):
    rows = [
        (user, movie, 1.0 + (user * movie) % 5, 10)
        for user in range(6)
        for movie in range(4)
    ]
    history_df = make_table_from_tuples(
        spark, "movie_ratings", " ".join(schemas.MOVIE_RATINGS), rows
    )
    # The malformed line ("x") is synthetic test data.
    lines_by_file = {
        "a": ["header", "70,1,5,20", "70,80,4,20"],
        "b": ["header", "70,1,1,30", "71,80,2,30", "x"],
    }
    raw_df = make_raw_lines_df(spark, lines_by_file)
    batches = [raw_df.where(raw_df.file_name == name) for name in lines_by_file]
    job = model_refresh.refresh_factor_model
    resumed_df = run_with_a_stop(
        job, "rating_lines", batches, history_df, stop_at=stop_at
    )
    folded_in_df = resumed_df.where("origin = 'folded_in'").select(
        "kind", "entity_id", "num_ratings"
    )
    assert_rows_equal(
        folded_in_df,
        [("user", 70, 2), ("user", 71, 1), ("movie", 1, 7), ("movie", 80, 2)],
    )

    single_run_dir = str(tmp_path / "at-once")
    stream_df = runtime.read_parquet_stream(
        spark, str(tmp_path / "landing"), "rating_lines"
    )
    model_refresh.refresh_factor_model(
        stream_df, history_df, single_run_dir
    ).awaitTermination()
    assert_rows_equal(
        *[
            df.selectExpr(
                "kind", "entity_id", "num_ratings", "origin", "posexplode(factors)"
            )
            for df in (
                resumed_df,
                runtime.get_result_table(spark, single_run_dir).read(),
            )
        ],
        tolerance=1e-4,
    )


def test_normal_equations_are_stored_only_for_popular_movies(
    spark, run_with_a_stop, output, monkeypatch
):
    monkeypatch.setattr(model_refresh, "HIT_RATINGS", 4)
    current_ratings = {
        (u, m): 1.0 + u * m % 5 for m, n in {1: 6, 2: 3, 3: 2}.items() for u in range(n)
    }
    rows = [(*pair, rating, 10) for pair, rating in current_ratings.items()]
    history_df = make_table_from_tuples(
        spark, "movie_ratings", " ".join(schemas.MOVIE_RATINGS), rows
    )
    # Movie 2 crosses the popularity threshold in the interrupted batch and is updated in the next.
    updates_by_file = {
        "a": {(7, 2): 5.0},
        "b": {(5, 2): 2.0},
        "c": {(0, 2): 4.5, (7, 3): 1.0},
    }
    lines_by_file = {}
    for name, updates in updates_by_file.items():
        lines_by_file[name] = [
            "header",
            *[f"{u},{m},{rating},20" for (u, m), rating in updates.items()],
        ]
        current_ratings |= updates
    raw_df = make_raw_lines_df(spark, lines_by_file)
    batches = [raw_df.where(raw_df.file_name == name) for name in lines_by_file]
    factors_df = run_with_a_stop(
        model_refresh.refresh_factor_model, "rating_lines", batches, history_df
    )

    equations_df = VersionedTable(spark, f"{output}/equations").read()
    assert_rows_equal(equations_df.select("movie_id", "n").distinct(), [(1, 6), (2, 5)])
    factors = {row[:2]: np.array(row.factors) for row in factors_df.collect()}
    for movie in (1, 2, 3):
        samples = [
            (factors["user", u], rating)
            for (u, m), rating in current_ratings.items()
            if m == movie
        ]
        (user_factors, targets), movie_factors = (
            map(np.array, zip(*samples)),
            factors["movie", movie],
        )
        gradient = (
            user_factors.T @ (user_factors @ movie_factors - targets)
            + 0.1 * len(targets) * movie_factors
        )
        assert gradient.min() > -1e-9 and np.allclose(gradient * movie_factors, 0)


def test_refreshed_model_covers_and_fits_streamed_ratings(spark, output):
    factor_rows = streams.stream_factor_model_refresh(
        spark, get_sample_dir(), output
    ).collect()
    factors = {(row.kind, row.entity_id): row.factors for row in factor_rows}
    assert (
        len(factors)
        == len(factor_rows)
        > models.read_factors(spark, f"{output}/trained").count()
    )
    current_ratings = run_duckdb_query(loads_sql.MERGED_RATINGS, get_sample_dir())
    streamed_ratings = [row[:3] for row in current_ratings if row[-1] == "delivered"]
    errors = [
        np.dot(factors["user", u], factors["movie", m]) - r
        for u, m, r in streamed_ratings
    ]
    assert np.sqrt(np.mean(np.square(errors))) < 0.7 * np.std(
        [row[2] for row in streamed_ratings]
    )


def test_popular_movie_is_refitted_on_all_current_ratings(spark):
    factor_rows = streams.stream_factor_model_refresh(
        spark, get_sample_dir("sf0.1")
    ).collect()
    current_ratings = run_duckdb_query(
        loads_sql.MERGED_RATINGS, get_sample_dir("sf0.1")
    )
    counts = Counter(
        key for row in current_ratings for key in zip(("user", "movie"), row)
    )
    assert (
        counts["movie", 589] > 1_000
        and {row[:2]: row.num_ratings for row in factor_rows} == counts
    )

    factors = {row[:2]: row.factors for row in factor_rows}
    user_factors, targets = zip(
        *[(factors["user", u], r) for u, m, r, *_ in current_ratings if m == 589]
    )
    user_factors = np.array(user_factors)
    movie_factors = np.array(factors["movie", 589])
    gradient = (
        user_factors.T @ (user_factors @ movie_factors - targets)
        + 0.1 * len(targets) * movie_factors
    )
    assert gradient.min() > -1e-6 and np.allclose(
        gradient * movie_factors, 0, atol=1e-6
    )


def test_leaderboard_batch_writes_only_changed_rows(spark, tmp_path, output):
    landing_dir = str(tmp_path / "landing")
    seen_files = set()
    movies_df = make_table_from_tuples(
        spark, "movies", "movie_id genres", [(0, "Drama")]
    )
    for n_ratings, epoch in ((20_000, 1), (50, 2)):
        batch_df = spark.range(n_ratings).selectExpr(
            "id", "id % 1000", "3D", f"{epoch}L"
        )
        batch_df.toDF(*schemas.MOVIE_RATINGS).write.mode("append").parquet(landing_dir)
        stream_df = runtime.read_parquet_stream(spark, landing_dir, "movie_ratings")
        ratings.genre_leaderboard(stream_df, movies_df, output).awaitTermination()
        rows_written = count_new_rows(output, seen_files)
    assert rows_written == 50 + 50 + 1
