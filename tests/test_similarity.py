"""Test the tiled cosine similarity searches against a dense matrix reference implementation."""

import itertools
import random
import re
import statistics
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from roamrank.operators import cosine_join, similarity
from roamrank.operators.ratings import split_train_test
from roamrank.plans import similarity as queries
from tests.support import (
    assert_rows_equal,
    total_io_bytes,
    run_duckdb_query,
    plans_that_run,
    get_sample_dir,
    stages_that_run,
    make_table_from_tuples,
)

LARGE_ID = 2**40


def make_movie_ratings_df(spark, rows):
    return make_table_from_tuples(
        spark, "movie_ratings", "user_id movie_id rating rated_epoch", rows
    )


@pytest.fixture(scope="module")
def rows():
    """Return ratings with hot keys (two movies, one user), duplicates, nulls and an isolated pair."""
    rng = random.Random(10)
    pairs = [(user, popular_movie) for user in range(60) for popular_movie in (0, 1)]
    pairs += [(0, movie) for movie in range(40)] + [(99, 99)]
    pairs += [(rng.randrange(60), rng.randrange(36)) for _ in range(500)]
    rating_values = [None, *[step / 2 for step in range(1, 11)]]
    return [
        (LARGE_ID + user, LARGE_ID - movie, rng.choice(rating_values))
        for user, movie in pairs
    ]


class ExactCosineSimilarities:
    """Pairwise cosine similarities for ``(id, feature, rating)`` entries, with one vector per ID."""

    def __init__(self, entries, more_than=0):
        ratings_by_id = defaultdict(lambda: defaultdict(list))
        for vector_id, feature, rating in entries:
            if rating is not None:
                ratings_by_id[vector_id][feature].append(rating)
        self.values = {
            vector_id: {
                feature: statistics.fmean(ratings)
                for feature, ratings in feature_ratings.items()
            }
            for vector_id, feature_ratings in ratings_by_id.items()
            if len(feature_ratings) > more_than
        }
        features = list(
            {feature for vector in self.values.values() for feature in vector}
        )
        dense = np.array(
            [[vector.get(f, 0) for f in features] for vector in self.values.values()]
        )
        dense /= np.linalg.norm(dense, axis=1, keepdims=True)
        self.ids = np.array(list(self.values))
        self.matrix = dense @ dense.T
        self.row = {vector_id: i for i, vector_id in enumerate(self.values)}

    def between(self, a, b):
        return self.matrix[self.row[a], self.row[b]]

    def best(self, vector_id, k, having=None):
        if vector_id not in self.row:
            return []
        cosines = self.matrix[self.row[vector_id]]
        order = np.lexsort((self.ids, -cosines.round(6)))
        neighbours = (
            (other, cosine)
            for other, cosine in zip(self.ids[order].tolist(), cosines[order].tolist())
            if other != vector_id
            and cosine > 0
            and (having is None or having in self.values[other])
        )
        return list(itertools.islice(neighbours, k))


def key_by_movie(rows):
    return [(movie, user, rating) for user, movie, rating in rows]


def test_norms_include_all_raters_and_duplicate_ratings_are_averaged(spark):
    rows = [
        (1, 7, 2.0, 5),
        (1, 7, 4.0, 9),
        (2, 7, 4.0, 1),
        (1, 8, 4.0, 1),
        (2, 8, 3.0, 1),
    ]
    ratings_df = make_movie_ratings_df(
        spark, [*rows, (2, 9, 3.0, 1), (3, 9, 4.0, 1), (3, 10, 1.0, 1)]
    )
    assert_rows_equal(
        similarity.compute_similarity_to_movie(ratings_df, 7),
        [(8, 2, 0.96), (9, 1, 0.48)],
    )
    mean_vector_df = similarity.compute_mean_vector_similarity(ratings_df, 7)
    assert_rows_equal(
        mean_vector_df.select("target_rating", "similarity"), [(2.0, 1.0)] * 4
    )
    assert similarity.compute_similarity_to_movie(ratings_df, 404).isEmpty()
    assert similarity.compute_mean_vector_similarity(ratings_df, 404).isEmpty()


@pytest.mark.parametrize("more_than", [0, 10])
def test_similar_movies(spark, any_size, rows, more_than):
    reference = ExactCosineSimilarities(key_by_movie(rows), more_than)
    expected = [
        (
            movie,
            rank,
            other,
            len(raters.keys() & reference.values[other].keys()),
            cosine,
        )
        for movie, raters in reference.values.items()
        for rank, (other, cosine) in enumerate(reference.best(movie, 3), start=1)
    ]
    assert_rows_equal(
        similarity.find_similar_movies(
            make_movie_ratings_df(spark, rows), 3, more_than
        ),
        expected,
    )


def test_neighbour_predictions(spark, any_size, rows):
    test_rows = [row for row in rows if (row[0] + 3 * row[1]) % 5 == 0] + [
        (1, LARGE_ID, 2.0),
        (LARGE_ID, 1, 2.0),
    ]
    train_rows = [row for row in rows if row not in test_rows]
    reference = ExactCosineSimilarities(key_by_movie(train_rows))
    mean = statistics.fmean(rating for *_, rating in train_rows if rating)
    expected = []
    for user, test_ratings in ExactCosineSimilarities(test_rows).values.items():
        for movie, rating in test_ratings.items():
            neighbours = dict(reference.best(movie, 3, having=user))
            values = [reference.values[other][user] for other in neighbours]
            prediction = (
                float(np.average(values, weights=list(neighbours.values())))
                if neighbours
                else mean
            )
            expected.append((user, movie, rating, len(neighbours), prediction))
    actual = similarity.predict_from_neighbours(
        make_movie_ratings_df(spark, train_rows),
        make_movie_ratings_df(spark, test_rows),
        k=3,
    )
    assert_rows_equal(actual, expected)


def assert_neighbour_quality(neighbours_df, reference, k):
    actual = defaultdict(list)
    for user, rank, other, cosine in sorted(neighbours_df.collect()):
        assert (
            cosine == pytest.approx(reference.between(user, other))
            and cosine > 0
            and other != user
        )
        assert rank == len(actual[user]) + 1
        actual[user].append((other, cosine))
    expected = {user: reference.best(user, k) for user in reference.values}
    for user, exact_neighbours in expected.items():
        assert len(dict(actual[user])) == len(actual[user]) == len(exact_neighbours)
        assert actual[user] == sorted(
            actual[user], key=lambda p: (-round(p[1], 6), p[0])
        )
    actual_total, optimal_total = (
        sum(c for neighbours in d.values() for _, c in neighbours)
        for d in (actual, expected)
    )
    assert actual_total >= 0.9 * optimal_total


def test_similar_users(spark, any_size, rows):
    actual = similarity.find_approx_similar_users(
        make_movie_ratings_df(spark, rows), k=3, more_than=0
    )
    assert_neighbour_quality(actual, ExactCosineSimilarities(rows), 3)


def test_similar_users_across_many_blocks(spark):
    data_dir = get_sample_dir("sf0.1")
    reference = ExactCosineSimilarities(
        run_duckdb_query(
            "SELECT user_id, movie_id, rating FROM movie_ratings", data_dir
        ),
        10,
    )
    assert_neighbour_quality(
        queries.approx_similar_users(spark, data_dir), reference, 10
    )


def test_high_activity_user_can_be_neighbour_of_low_activity_user(spark):
    rows = [(0, movie, 3.0) for movie in range(12_000)] + [
        (1, movie, 3.0) for movie in range(900)
    ]
    rows += [(user, movie, 3.0) for user in (2, 3) for movie in (0, 20_000)]
    actual = similarity.find_approx_similar_users(
        make_movie_ratings_df(spark, rows), k=1, more_than=0
    )
    assert_rows_equal(actual.where("user_id = 1"), [(1, 1, 0, (900 / 12_000) ** 0.5)])


def test_load_is_balanced_across_many_tiles(spark, monkeypatch):
    monkeypatch.setattr(cosine_join, "POSTINGS_PER_CHUNK", 50)
    monkeypatch.setattr(cosine_join, "MAX_TILE_WORK", 2_700)
    user_expr = "if(id < 2000, 0, id % 3000)"
    movie_expr = "if(id % 7 < 2, 0, pmod(hash(id), 2000))"
    entries_df = spark.range(100_000).selectExpr(
        f"{movie_expr} AS movie", f"{user_expr} AS user", "1D AS value"
    )
    vectors = cosine_join.SparseVectors.of(
        entries_df.distinct(), "movie", "user", "value"
    )
    tiles = cosine_join._Tiling.plan(vectors, vectors.entries).tiles()
    loads = np.array(tiles.agg(F.expr("sum(size(own) * size(postings))")).collect())[
        :, 1
    ]
    assert len(loads) >= 1_000 and loads.max() < 2 * loads.mean()


def test_hot_key_detection_does_not_recompute_average_ratings(spark, as_if_large, rows):
    with plans_that_run(spark, (plans := []).append):
        similarity.compute_similarity_to_movie(
            make_movie_ratings_df(spark, rows), LARGE_ID
        ).collect()
    # Expect one aggregation for the target movie's ratings and one for all other ratings.
    assert (
        sum(bool(re.search(r"keys=\[user_id#\w+, movie_id", plan)) for plan in plans)
        == 2
    )


def measure_bytes_per_rating(spark, search_fn, ratings_per_user):
    """Return the I/O bytes per rating when ``search_fn`` runs on 20,000 ratings of 2,000 movies."""
    columns = (
        f"id div {ratings_per_user} AS user_id",
        "pmod(xxhash64(id), 2000) AS movie_id",
    )
    ratings_df = spark.range(20_000).selectExpr(*columns, "1D + id % 5 AS rating")
    with stages_that_run(spark) as stages:
        assert search_fn(ratings_df).collect()
    return total_io_bytes(stages) / 20_000


def test_similar_movies_io_does_not_scale_with_ratings_per_user(spark, monkeypatch):
    monkeypatch.setattr(cosine_join, "MAX_TILE_WORK", 100_000)
    low_activity_bytes, high_activity_bytes = (
        measure_bytes_per_rating(
            spark, lambda df: similarity.find_similar_movies(df, 3, 0), ratings_per_user
        )
        for ratings_per_user in (20, 400)
    )
    assert high_activity_bytes < 1.5 * low_activity_bytes


def test_breaks_ties_by_lowest_id_across_blocks(spark, as_if_large):
    rows = [(user, movie, 3.0) for user in (1, 2) for movie in range(50)]
    expected = [
        (movie, rank, other, 2, 1.0)
        for movie in range(50)
        for rank, other in enumerate([n for n in range(3) if n != movie][:2], start=1)
    ]
    assert_rows_equal(
        similarity.find_similar_movies(make_movie_ratings_df(spark, rows), 2, 0),
        expected,
    )


def test_neighbour_predictions_io_does_not_scale_with_ratings_per_user(
    spark, monkeypatch
):
    monkeypatch.setattr(cosine_join, "MAX_TILE_WORK", 100_000)

    def predict(ratings_df):
        return similarity.predict_from_neighbours(*split_train_test(ratings_df), k=3)

    low_activity_bytes, high_activity_bytes = (
        measure_bytes_per_rating(spark, predict, ratings_per_user)
        for ratings_per_user in (20, 400)
    )
    assert high_activity_bytes < 1.5 * low_activity_bytes
