import datetime
import itertools
import random

import numpy as np
import pytest

from roamrank.operators import demand, network
from roamrank.plans import stations as station_queries
from roamrank.plans import trips as trip_queries
from roamrank.plans.shared_sql import TRIP_SIDES
from roamrank.storage.table import VersionedTable
from tests.support import (
    assert_rows_equal,
    run_duckdb_query,
    make_table_from_dicts,
    get_sample_dir,
    make_trip,
)

ROUTES_SQL = "SELECT start_station_id AS a, end_station_id AS b FROM trips WHERE a != b"


def compute_stationary_distribution(routes):
    station_ids = sorted({station for route in routes for station in route})
    station_index = {station: i for i, station in enumerate(station_ids)}
    adjacency = np.zeros((len(station_ids), len(station_ids)))
    for start, end in routes:
        adjacency[station_index[start], station_index[end]] += 1
    adjacency[adjacency.sum(axis=1) == 0] = 1
    transition_matrix = 0.85 * adjacency / adjacency.sum(
        axis=1, keepdims=True
    ) + 0.15 / len(station_ids)
    return list(
        zip(station_ids, np.linalg.matrix_power(transition_matrix, 512)[0].tolist())
    )


def test_pagerank_handles_cycles_source_nodes_and_dangling_nodes(spark, any_size):
    routes = [(1, 2), (1, 2), (2, 1), (3, 1), (2, 4), (5, 6), (6, 5)]
    trip_rows = [make_trip(*route) for route in [*routes, (7, 7), (8, None)]]
    ranks_df = network.compute_station_pagerank(
        make_table_from_dicts(spark, "trips", trip_rows)
    )
    assert_rows_equal(ranks_df, compute_stationary_distribution(routes), tolerance=1e-7)


def test_pagerank_matches_stationary_distribution_on_sample_data(spark):
    ranks = dict(trip_queries.station_flow_rank(spark, get_sample_dir()).collect())
    assert ranks == pytest.approx(
        dict(
            compute_stationary_distribution(
                run_duckdb_query(ROUTES_SQL, get_sample_dir())
            )
        ),
        rel=1e-6,
    )


def test_service_areas_recover_synthetic_communities(spark, any_size):
    communities = [range(first_id, first_id + 5) for first_id in (10, 20, 30)]
    routes = [
        route
        for community in communities
        for route in itertools.permutations(community, 2)
    ]
    routes += [(10, 20), (21, 31), (40, 41), (50, 50), (60, None)]
    areas_df = network.detect_service_areas(
        make_table_from_dicts(spark, "trips", [make_trip(*route) for route in routes])
    )
    rows = {row.station_id: row for row in areas_df.collect()}
    stations = {station for route in routes for station in route if station}
    assert {s: row.community_id for s, row in rows.items()} == {
        s: s // 10 * 10 for s in stations
    }
    assert [rows[station][2:] for station in (10, 50, 60)] == [
        (9, 8 / 9),
        (2, 1.0),
        (0, None),
    ]


def test_most_sample_trips_stay_within_one_service_area(spark):
    areas_df = trip_queries.station_communities(spark, get_sample_dir())
    area_by_station = dict(areas_df.select("station_id", "community_id").collect())
    area_pairs = np.array(
        [
            (area_by_station[a], area_by_station[b])
            for a, b in run_duckdb_query(ROUTES_SQL, get_sample_dir())
        ]
    )
    intra_area_share = np.mean(area_pairs[:, 0] == area_pairs[:, 1])
    random_baseline = np.sum(
        (np.unique(area_pairs, return_counts=True)[1] / area_pairs.size) ** 2
    )
    assert intra_area_share > 0.5
    assert intra_area_share - random_baseline > 0.3


def test_usage_clusters_are_compact_and_centroids_are_saved(spark, output):
    counts = {}
    for station, slot, n in run_duckdb_query(
        f"SELECT station_id, if(side = 'end', 4, 0) + hour(side_time) // 6 AS slot, count(*) "
        f"FROM {TRIP_SIDES} WHERE station_id IS NOT NULL AND slot IS NOT NULL GROUP BY ALL",
        get_sample_dir(),
    ):
        counts.setdefault(station, np.zeros(8))[slot] = n
    assignments = station_queries.station_usage_clusters(
        spark, get_sample_dir(), output
    ).collect()
    assert {r.station_id: r.n_events for r in assignments} == {
        station: n.sum() for station, n in counts.items() if n.sum() > 10
    }
    profiles = np.array([counts[row.station_id] / row.n_events for row in assignments])
    labels = np.array([row.cluster_id - 1 for row in assignments])
    centroids = np.array([profiles[labels == label].mean(axis=0) for label in range(4)])
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(labels)), labels]
    assert [row.centre_distance for row in assignments] == pytest.approx(
        assigned_distances
    )
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.97
    assert np.sum(assigned_distances**2) <= 0.6 * np.sum(
        (profiles - profiles.mean(axis=0)) ** 2
    )
    stored_rows = VersionedTable(spark, output).read().orderBy("cluster_id").collect()
    assert np.allclose([row.centre for row in stored_rows], centroids)


def test_usage_clusters_with_fewer_profiles_than_clusters(spark):
    assignments_df = demand.cluster_usage_profiles(
        make_table_from_dicts(spark, "trips", [make_trip(1, 2), make_trip(3, 4)] * 11)
    ).stations
    labels = dict(assignments_df.select("station_id", "cluster_id").collect())
    assert labels[1] == labels[3] != labels[2] == labels[4]


def test_forecast_outperforms_mean_baseline(spark):
    forecast_pdf = station_queries.station_demand_forecast(
        spark, get_sample_dir()
    ).toPandas()
    assert (forecast_pdf.groupby("station_id").size() == 28).all()
    assert (forecast_pdf.forecast >= 0).all()
    rmse = (
        forecast_pdf[["forecast", "baseline"]]
        .sub(forecast_pdf.n_starts, axis=0)
        .pow(2)
        .mean()
        ** 0.5
    )
    assert rmse.forecast < 0.95 * rmse.baseline


def test_forecast_does_not_leak_future_data(spark):
    rng = random.Random(9)
    cutoff_date = datetime.date(2024, 3, 20)
    history = [
        make_trip(1 + day % 2, 9, f"03-{day} {rng.randint(10, 23)}:00")
        for day in range(10, 20)
    ]
    future = [make_trip(1, 9, "03-20 08:00")] * 5 + [make_trip(3, 9, "03-21 08:00")]
    history_only_df = demand.forecast_starts(
        make_table_from_dicts(spark, "trips", history), cutoff_date
    )
    with_future_df = demand.forecast_starts(
        make_table_from_dicts(spark, "trips", history + future), cutoff_date
    )
    assert_rows_equal(history_only_df.drop("n_starts"), with_future_df.drop("n_starts"))
    nonzero_starts_df = with_future_df.where("n_starts > 0").drop("forecast")
    assert_rows_equal(nonzero_starts_df, [(1, cutoff_date, "morning", 5, 5 / 40)])
