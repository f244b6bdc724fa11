"""Test the pruned spatial searches against brute-force pairwise comparisons in plain Python."""

import itertools
import math
import random

import pytest

from roamrank.operators import density, places
from roamrank.plans import places as queries
from tests.support import (
    assert_rows_equal,
    run_duckdb_query,
    great_circle_km,
    get_sample_dir,
    make_table_from_tuples,
)

INVALID_COORDINATES = [
    (None, 1.0),
    (1.0, None),
    (91.0, 0.0),
    (0.0, -181.0),
    (math.nan, 0.0),
]


def generate_point_cluster(rng, lat, lon, stddev, size):
    return [
        (min(rng.gauss(lat, stddev), 90.0), (rng.gauss(lon, stddev) + 180) % 360 - 180)
        for _ in range(size)
    ]


def make_point_layouts():
    rng = random.Random(5)
    angles = [2 * math.pi * rng.random() for _ in range(40)]
    return {
        "towns": generate_point_cluster(rng, 55.75, 37.6, 0.002, 60)
        + generate_point_cluster(rng, 48, 53, 0.0003, 20)
        + [(0.0, 0.0)],
        "one crowded point": [(55.7, 37.5)] * 30
        + generate_point_cluster(rng, 55.7, 37.5, 0.001, 12),
        "seams": generate_point_cluster(rng, 67, 180, 0.001, 25)
        + [(90 - rng.random() / 1000, rng.uniform(-180, 180)) for _ in range(15)],
        "globe": [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(40)],
        "ring": [(math.sin(angle), 20 + math.cos(angle)) for angle in angles],
        "three": [(1.0, 1.0), (1.0, 1.0), (2.0, 2.0)],
        "alone": [(-40.0, -70.0)],
    }


@pytest.fixture(scope="module")
def register():
    """Map each place ID to its district and point. IDs exceed 32 bits and have no spatial order."""
    locations = [
        (name, point)
        for name, points in make_point_layouts().items()
        for point in points
    ]
    return dict(
        zip(random.Random(6).sample(range(-(2**40), 2**40), len(locations)), locations)
    )


@pytest.fixture(scope="module")
def distances(register):
    return {
        (a, b): great_circle_km(*register[a][1], *register[b][1])
        for a, b in itertools.permutations(register, 2)
    }


@pytest.fixture
def frame(spark, register):
    rows = [(place, "area", name, *point) for place, (name, point) in register.items()]
    rows += [
        (place, "area", "towns", *point)
        for place, point in enumerate(INVALID_COORDINATES)
    ]
    return make_table_from_tuples(
        spark, "places", "place_id adm_area district lat lon", rows
    )


def rank_pairs_by_distance(pairs, k, sign=1):
    top_pairs = sorted(
        pairs.items(), key=lambda item: (sign * round(item[1], 6), item[0])
    )[:k]
    return [(rank, *pair, km) for rank, (pair, km) in enumerate(top_pairs, start=1)]


@pytest.mark.parametrize("k", [1, 4])
def test_nearest_neighbours(any_size, frame, register, distances, k):
    expected = []
    for place in register:
        candidates = {
            (other,): distances[place, other] for other in register if other != place
        }
        expected += [(place, *row) for row in rank_pairs_by_distance(candidates, k)]
    assert_rows_equal(places.find_nearest_neighbours(frame, k), expected)


def test_extreme_pairs_overall(any_size, frame, distances):
    pairs = {(a, b): km for (a, b), km in distances.items() if a < b}
    expected = [("closest", *row) for row in rank_pairs_by_distance(pairs, 10)]
    expected += [
        ("farthest", *row) for row in rank_pairs_by_distance(pairs, 10, sign=-1)
    ]
    assert_rows_equal(places.find_extreme_pairs(frame), expected)


def test_extreme_pairs_per_district(any_size, frame, register, distances):
    expected = []
    for name in make_point_layouts():
        place_ids = sorted(
            place for place, (district, _) in register.items() if district == name
        )
        pairs = {pair: distances[pair] for pair in itertools.combinations(place_ids, 2)}
        expected += [
            (name, "closest", *row) for row in rank_pairs_by_distance(pairs, 5)
        ]
        expected += [
            (name, "farthest", *row)
            for row in rank_pairs_by_distance(pairs, 5, sign=-1)
        ]
    assert_rows_equal(places.find_extreme_pairs(frame, k=5, per=["district"]), expected)


@pytest.mark.parametrize("radius", [0, 0.1, 3000, None])
def test_pairs_within_radius(any_size, frame, distances, radius):
    max_km = math.inf if radius is None else radius
    expected = [
        (a, b, km)
        for (a, b), km in distances.items()
        if a < b and round(km, 6) <= max_km
    ]
    assert_rows_equal(
        places.find_pairs_within_radius(frame, radius).drop("name_a", "name_b"),
        expected,
    )


@pytest.mark.parametrize("radius", [0.1, 0.06])
def test_density_clusters(any_size, frame, register, distances, radius):
    neighbours = {place: set() for place in register}
    for (a, b), km in distances.items():
        if round(km, 6) <= radius:
            neighbours[a].add(b)
    core_points, labels = {
        place for place in neighbours if len(neighbours[place]) >= 4
    }, {}
    for root in sorted(core_points):
        frontier = {root} - labels.keys()
        while frontier:
            labels |= dict.fromkeys(frontier, root)
            frontier = {
                b for a in frontier for b in neighbours[a] & core_points
            } - labels.keys()
    expected = [(place, "core", labels[place]) for place in core_points]
    for place in neighbours.keys() - core_points:
        label = min(
            (labels[core] for core in neighbours[place] & core_points), default=None
        )
        expected.append((place, "noise" if label is None else "border", label))
    assert {kind for _, kind, _ in expected} == {"core", "border", "noise"}
    assert_rows_equal(density.cluster_by_density(frame, radius), expected)


def test_pair_distance_cdf_is_exact_for_small_input(frame, distances):
    expected = [
        (
            band,
            len(distances) // 2,
            sum(km <= band for km in distances.values()) / len(distances),
        )
        for band in places.DISTANCE_BANDS_KM
    ]
    assert_rows_equal(places.estimate_pair_distance_cdf(frame), expected)


def test_pair_distance_cdf_is_within_tolerance_for_large_input(spark):
    valid_points_sql = (
        "SELECT lat, lon FROM places WHERE abs(lat) <= 90 AND abs(lon) <= 180"
    )
    pairs = itertools.combinations(
        run_duckdb_query(valid_points_sql, get_sample_dir()), 2
    )
    distances_km = [great_circle_km(*a, *b) for a, b in pairs]
    expected = [
        (
            band,
            len(distances_km),
            sum(km <= band for km in distances_km) / len(distances_km),
        )
        for band in places.DISTANCE_BANDS_KM
    ]
    assert_rows_equal(
        queries.approx_pair_distance_shares(spark, get_sample_dir()),
        expected,
        tolerance=0.005,
    )


def test_rejects_invalid_parameters(frame):
    with pytest.raises(ValueError):
        places.with_distance_to_point(frame, (100, 0))
    with pytest.raises(ValueError):
        places.find_pairs_within_radius(frame, -1)
    with pytest.raises(ValueError):
        places.find_nearest_places(frame, k=0)


def test_resolve_venues_transitively_groups_nearby_places_with_same_name(
    spark, any_size
):
    rows = [(n, "Кафе", 10 + n * 0.0002, 20.0) for n in range(1, 9)]
    rows += [
        (9, " КАФЕ ", 10.0002, 20.0),
        (10, "Other", 10.0002, 20.0),
        (11, "Кафе", 10.002, 20.0),
    ]
    rows += [(12, "a", 5.0, 179.99995), (13, "A", 5.0, -179.99995)]
    unmatchable_rows = [
        ("b", 0.0, 0.0),
        (" ", 1.0, 1.0),
        (None, 1.0, 1.0),
        ("c", 91.0, 1.0),
    ] * 2
    rows += [(n, *row) for n, row in enumerate(unmatchable_rows, start=14)]
    expected = [(n, 1, 9) for n in range(1, 10)] + [(12, 12, 2), (13, 12, 2)]
    expected += [(n, n, 1) for n in (10, 11, *range(14, 22))]
    register = make_table_from_tuples(
        spark, "places", "place_id place_name lat lon", rows
    )
    assert_rows_equal(density.resolve_venues(register), expected)
