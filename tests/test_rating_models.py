import hashlib
import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.ml.evaluation import RegressionEvaluator

from roamrank.jobs import models
from roamrank.operators import evaluation, offsets, ratings
from roamrank.operators.factors import (
    FactorModel,
    FactorSettings,
    TrainingSet,
    fit_factors,
    fold_in,
)
from roamrank.operators.recommendations import recommend_by_factors
from roamrank.plans import models as queries
from roamrank.plans import reports
from roamrank.plans.shared_sql import MOVIE_GENRES, NON_NULL_RATINGS, SPLIT_RATINGS
from roamrank.sources.readers import read_table
from tests.support import (
    assert_rows_equal,
    total_io_bytes,
    run_duckdb_query,
    get_sample_dir,
    stages_that_run,
    make_table_from_tuples,
)

SCORABLE_RATINGS_SQL = f"""(
    WITH split AS {SPLIT_RATINGS}, train AS (FROM split WHERE subset = 'train')
    SELECT *, user_id IN (SELECT user_id FROM train) AND movie_id IN (SELECT movie_id FROM train)
               AS known,
           pow(rating - (SELECT avg(rating) FROM train), 2) AS squared_error
    FROM split WHERE subset = 'test')"""


def make_movie_ratings_df(spark, rows):
    return make_table_from_tuples(
        spark, "movie_ratings", "user_id movie_id rating", rows
    )


def make_factor_model(spark, user_factors, movie_factors):
    factor_dfs = [
        spark.createDataFrame(
            list(factors.items()), f"{key} bigint, factors array<double>"
        )
        for key, factors in zip(ratings.USER_MOVIE_KEYS, (user_factors, movie_factors))
    ]
    return FactorModel(
        FactorSettings(rank=len(next(iter(movie_factors.values())))), *factor_dfs
    )


def rmse(errors):
    return math.sqrt(np.mean(np.square(list(errors))))


def compute_hash_bucket(seed, user, movie):
    return int(hashlib.md5(f"{seed}:{user}:{movie}".encode()).hexdigest()[:8], 16) % 100


def test_split_respects_seed_and_train_share(spark):
    rows = [(user, 2**40 + user % 7, 3.0) for user in range(-20, 60)] * 2
    expected = [
        (*row, "train" if compute_hash_bucket(7, *row[:2]) < 57 else "test")
        for row in rows
    ]
    actual = ratings.with_split_label(
        make_movie_ratings_df(spark, [*rows, (1, 1, None)]), seed=7, train_share=0.57
    )
    assert_rows_equal(actual.drop("rated_epoch"), expected)


@pytest.mark.parametrize("share", [0.805, -0.1, 1.01])
def test_split_rejects_invalid_train_share(spark, share):
    with pytest.raises(ValueError, match="whole percent"):
        ratings.with_split_label(make_movie_ratings_df(spark, []), train_share=share)


def test_ids_with_same_low_32_bits_do_not_collide(spark, any_size):
    users = [5, 5 + 2**32, -(2**62)]
    movies = [9, 9 + 2**32]
    rated_pairs = zip(itertools.product(users, movies), [0.5, 1.5, 1.5, 3.5, 2.5, 5.5])
    rows = [(*pair, rating) for pair, rating in rated_pairs]
    settings = FactorSettings(rank=2, regularisation=0.001)
    predictions_df = fit_factors(make_movie_ratings_df(spark, rows), settings).predict(
        make_movie_ratings_df(spark, [*rows, (6, 9, 1.0)])
    )
    expected = [*rows, (6, 9, None)]
    assert_rows_equal(
        predictions_df.select("user_id", "movie_id", "prediction"),
        expected,
        tolerance=0.15,
    )


def test_input_partitioning_does_not_change_model(spark):
    train_df, test_df = ratings.split_train_test(
        read_table(spark, get_sample_dir(), "movie_ratings")
    )
    input_dfs = train_df, train_df.repartition(5, "rating")
    assert_rows_equal(
        *[fit_factors(df).predict(test_df) for df in input_dfs], tolerance=1e-4
    )


def test_held_out_predictions_beat_baseline_and_match_report(spark):
    predictions_df = queries.factor_model_predictions(spark, get_sample_dir())
    scorable_rows = run_duckdb_query(
        f"SELECT user_id, movie_id, rating FROM {SCORABLE_RATINGS_SQL} WHERE known",
        get_sample_dir(),
    )
    assert_rows_equal(predictions_df.drop("prediction"), scorable_rows)
    assert predictions_df.where("prediction < 0").isEmpty()

    report = reports.recommender_evaluation(spark, get_sample_dir()).first()
    train_sql = (
        f"SELECT count(*), avg(rating) FROM {SPLIT_RATINGS} WHERE subset = 'train'"
    )
    test_sql = f"SELECT count(*), sqrt(avg(squared_error)), count_if(known) FROM {SCORABLE_RATINGS_SQL}"
    assert_rows_equal(
        [(report.n_train, report.train_mean)],
        run_duckdb_query(train_sql, get_sample_dir()),
    )
    assert_rows_equal(
        [(report.n_test, report.baseline_rmse, report.n_scored)],
        run_duckdb_query(test_sql, get_sample_dir()),
    )
    expected_rmse = RegressionEvaluator(labelCol="rating").evaluate(predictions_df)
    assert report.model_rmse == pytest.approx(expected_rmse, rel=1e-4)
    assert report.model_rmse < 0.85 * report.baseline_rmse


def test_model_beats_baseline_in_every_large_genre(spark):
    actual = queries.recommender_error_by_genre(spark, get_sample_dir()).collect()
    expected = run_duckdb_query(
        "SELECT genre, count(*), count_if(known), sqrt(avg(squared_error) FILTER (known)) "
        f"FROM {SCORABLE_RATINGS_SQL} JOIN {MOVIE_GENRES} USING (movie_id) GROUP BY genre",
        get_sample_dir(),
    )
    assert_rows_equal([row[:4] for row in actual], expected)
    large_genres = [row for row in actual if row.n_scored >= 500]
    assert large_genres and all(
        row.model_rmse < row.baseline_rmse for row in large_genres
    )


def test_cold_start_rows_count_toward_baseline_rmse_but_not_model_rmse(spark):
    model = make_factor_model(spark, {1: [1.0]}, {10: [4.0]})
    train_df = make_movie_ratings_df(spark, [(1, 10, 3.0)])
    test_df = make_movie_ratings_df(
        spark, [(1, 10, 5.0), (1, 10, 5.0), (2, 10, 3.0), (1, 11, 4.0)]
    )
    metrics_df = evaluation.compare_with_baseline(model, train_df, test_df)
    assert_rows_equal(metrics_df, [(1, 4, 3.0, 1.5, 2, 1.0)])
    movies_df = make_table_from_tuples(
        spark, "movies", "movie_id genres", [(10, "Drama|Drama"), (11, "Crime")]
    )
    expected = [("Drama", 3, 2, 2.0, 1.0), ("Crime", 1, 0, None, None)]
    assert_rows_equal(
        evaluation.error_by_genre(model, train_df, test_df, movies_df), expected
    )


def test_held_out_ratings_do_not_leak_into_predictions_or_tuning(spark):
    def predict_and_tune(test_rating):
        rows = [
            (
                user,
                movie,
                (
                    test_rating
                    if compute_hash_bucket(42, user, movie) >= 80
                    else 1.0 + user * movie % 5
                ),
            )
            for user in range(2**40, 2**40 + 12)
            for movie in range(8)
        ]
        ratings_df = make_movie_ratings_df(spark, [*rows, *rows[:9], (1, 1, None)])
        train_df, test_df = ratings.split_train_test(ratings_df)
        predictions_df = fit_factors(train_df).predict(test_df).drop("rating")
        return predictions_df, evaluation.tune_factors(ratings_df, [2], [0.1, 1.0])

    for low_result, high_result in zip(predict_and_tune(0.5), predict_and_tune(5.0)):
        assert_rows_equal(low_result, high_result, tolerance=1e-5)


def test_ndcg_matches_manual_calculation(spark):
    model = make_factor_model(spark, {1: [1.0], 2: [1.0]}, {10: [1.0], 11: [2.0]})
    train_df = make_movie_ratings_df(spark, [(2, 10, 5.0), (2, 11, 1.0)])
    test_df = make_movie_ratings_df(
        spark, [(1, 10, 1.0), (1, 11, 3.0), (1, 11, 5.0), (2, 10, 3.0), (2, 12, 3.0)]
    )
    reversed_ndcg = (1 + 4 / math.log2(3)) / (4 + 1 / math.log2(3))
    assert_rows_equal(
        evaluation.evaluate_ndcg(model, train_df, test_df), [(1, reversed_ndcg, 1.0)]
    )


def test_ndcg_is_truncated_at_rank_ten(spark):
    movies = range(1, 13)
    model = make_factor_model(
        spark, {1: [1.0]}, {movie: [1 / movie] for movie in movies}
    )
    ratings_df = make_movie_ratings_df(
        spark, [(1, movie, float(movie)) for movie in movies]
    )
    worst_dcg, ideal_dcg = (
        sum(gain / math.log2(i) for i, gain in enumerate(order[:10], start=2))
        for order in (movies, movies[::-1])
    )
    assert_rows_equal(
        evaluation.evaluate_ndcg(model, ratings_df, ratings_df),
        [(1, 1.0, worst_dcg / ideal_dcg)],
    )


def test_model_ndcg_beats_movie_mean_baseline(spark):
    metrics = queries.recommender_ranking_evaluation(
        spark, get_sample_dir("sf0.1")
    ).first()
    assert metrics.baseline_ndcg < metrics.model_ndcg <= 1


def test_tuning_saves_trial_with_lowest_validation_rmse(spark, output):
    trials = queries.factor_model_tuning(spark, get_sample_dir(), output).collect()
    assert sorted(row[:2] for row in trials) == list(
        itertools.product((5, 10), (0.05, 0.1, 0.3))
    )
    rows = run_duckdb_query(
        f"SELECT user_id, movie_id, rating FROM {NON_NULL_RATINGS}", get_sample_dir()
    )
    users, movies, train_ratings = zip(
        *[row for row in rows if compute_hash_bucket(42, *row[:2]) < 70]
    )
    users, movies = set(users), set(movies)
    validation_ratings = [
        r
        for u, m, r in rows
        if 70 <= compute_hash_bucket(42, u, m) < 80 and u in users and m in movies
    ]
    expected = len(validation_ratings), rmse(
        validation_ratings - np.mean(train_ratings)
    )
    assert_rows_equal(
        [(row.n_scored, row.baseline_rmse) for row in trials], [expected] * len(trials)
    )
    (best_trial,) = [row for row in trials if row.is_best]
    assert best_trial.validation_rmse == min(row.validation_rmse for row in trials)
    assert best_trial.validation_rmse < 0.85 * best_trial.baseline_rmse
    saved_settings = models.read_settings(spark, output)
    assert (saved_settings.rank, saved_settings.regularisation) == best_trial[:2]


def test_tuning_io_scales_linearly_with_rating_count(spark, monkeypatch):
    monkeypatch.setattr("pyspark.SparkContext.defaultParallelism", 3)
    monkeypatch.setattr("roamrank.operators.factors.RATINGS_PER_BLOCK", 500)

    def measure_bytes_per_rating(n):
        columns = "id div 50 AS user_id", f"pmod(xxhash64(id), {n // 50}) AS movie_id"
        ratings_df = spark.range(n).selectExpr(*columns, "1D + id % 5 AS rating")
        with stages_that_run(spark) as stages:
            evaluation.tune_factors(ratings_df, [10], [0.1])
        return total_io_bytes(stages) / n

    assert measure_bytes_per_rating(60_000) < 1.1 * measure_bytes_per_rating(6_000)


def test_fit_parallelism_does_not_change_model(spark, monkeypatch):
    monkeypatch.setattr("roamrank.operators.factors.RATINGS_PER_BLOCK", 50)
    ratings_df = make_movie_ratings_df(
        spark, [(u, m, 1.0 + u * m % 5) for u in range(20) for m in range(10)]
    )
    fitted_models = [
        TrainingSet(ratings_df).fit(FactorSettings(rank=3), parallelism)
        for parallelism in (1, 100)
    ]
    assert_rows_equal(
        *[model.predict(ratings_df) for model in fitted_models], tolerance=1e-4
    )


def recommend_top_k_unseen(user_factors, movie_factors, seen_pairs, k):
    return [
        (user, rank, movie, -negated_score)
        for user, user_vector in user_factors.items()
        for rank, (negated_score, movie) in enumerate(
            sorted(
                (-float(np.dot(user_vector, movie_vector)), movie)
                for movie, movie_vector in movie_factors.items()
                if (user, movie) not in seen_pairs
            )[:k],
            start=1,
        )
    ]


def test_stored_factors_fit_ratings_and_reproduce_recommendations(spark, output):
    actual = queries.factor_recommendations(spark, get_sample_dir(), output)
    rows = run_duckdb_query(
        f"SELECT user_id, movie_id, rating FROM {NON_NULL_RATINGS}", get_sample_dir()
    )
    counts = Counter(
        key for user, movie, _ in rows for key in (("user", user), ("movie", movie))
    )
    stored_factors = models.read_factors(spark, f"{output}/model").collect()
    assert {row[:2]: row.num_ratings for row in stored_factors} == counts
    assert all(
        len(row.factors) == 10 and min(row.factors) >= 0 for row in stored_factors
    )
    assert models.read_settings(spark, f"{output}/model") == FactorSettings()

    user_factors, movie_factors = (
        {r[1]: r.factors for r in stored_factors if r.kind == k}
        for k in ("user", "movie")
    )
    train_rmse = rmse(
        np.dot(user_factors[user], movie_factors[movie]) - rating
        for user, movie, rating in rows
    )
    assert train_rmse < 0.7 * np.std([rating for *_, rating in rows])
    catalog_rows = run_duckdb_query("SELECT movie_id FROM movies", get_sample_dir())
    candidates = {
        movie: movie_factors[movie]
        for (movie,) in catalog_rows
        if counts["movie", movie] > 10
    }
    assert_rows_equal(
        actual.drop("title"),
        recommend_top_k_unseen(user_factors, candidates, {r[:2] for r in rows}, 10),
    )


def test_pruned_recommendations_are_exact(spark, any_size):
    rng = random.Random(11)
    user_factors, movie_factors = (
        {n: [rng.random() ** 3 for _ in range(3)] for n in range(40)} for _ in "um"
    )
    seen_pairs = {(rng.randrange(40), rng.randrange(40)) for _ in range(400)}
    seen_pairs |= {(0, movie) for movie in movie_factors} | {
        (1, movie) for movie in range(38)
    }
    actual = recommend_by_factors(
        make_factor_model(spark, user_factors, movie_factors),
        make_movie_ratings_df(spark, [(*pair, 3.0) for pair in seen_pairs]),
        make_table_from_tuples(
            spark, "movies", "movie_id", [(movie,) for movie in movie_factors]
        ),
        k=3,
        more_than=0,
    )
    assert_rows_equal(
        actual.drop("title"),
        recommend_top_k_unseen(user_factors, movie_factors, seen_pairs, 3),
    )


def test_fold_in_finds_optimal_non_negative_factors(spark, any_size):
    rng = random.Random(12)
    movie_factors = {
        movie: [rng.random() ** 2 for _ in range(5)] for movie in range(30)
    }
    rows = [
        (rng.randrange(25), rng.randrange(30), rng.choice([0.5, 5.0]))
        for _ in range(150)
    ]
    model = make_factor_model(spark, {}, movie_factors)
    actual = fold_in(
        make_movie_ratings_df(spark, rows), "user_id", model.movies, model.settings
    ).collect()
    assert any(0 in row.factors for row in actual)
    for user, n, factors in actual:
        a, b = map(
            np.array,
            zip(*[(movie_factors[m], rating) for u, m, rating in rows if u == user]),
        )
        gradient = a.T @ (a @ factors - b) + 0.1 * n * np.array(factors)
        assert n == len(b) and min(factors) >= 0 and gradient.min() > -1e-9
        assert np.allclose(gradient * factors, 0)


def test_hot_key_handling_does_not_change_fold_in_result(spark, monkeypatch):
    model = make_factor_model(
        spark, {}, {movie: [1.0, movie / 30] for movie in range(30)}
    )
    rows = [
        (user, movie, 1.0 + movie % 5)
        for user in (1, 9)
        for movie in range(0, 40, user)
    ]
    ratings_df = make_movie_ratings_df(spark, [*rows, (5, 404, 3.0)])

    def run_fold_in():
        factors_df = fold_in(ratings_df, "user_id", model.movies, model.settings)
        return factors_df.selectExpr(
            "user_id", "num_ratings", "posexplode(factors)"
        ).collect()

    expected = run_fold_in()
    assert {row[:2] for row in expected} == {(1, 30), (9, 4)}
    monkeypatch.setattr("roamrank.operators.factors.MAX_FOLDED_PER_KEY", 10)
    assert_rows_equal(run_fold_in(), expected)


def exact_adjusted_ratings(rows):
    ratings_by_movie = defaultdict(list)
    for _, movie, rating in rows:
        ratings_by_movie[movie].append(rating)
    bias_keys = {
        key for user, movie, _ in rows for key in (("user", user), ("movie", movie))
    }
    index = {key: i for i, key in enumerate(bias_keys)}
    mean = np.mean([rating for *_, rating in rows])
    matrix = 10 * np.eye(len(index))
    rhs = np.zeros(len(index))
    for user, movie, rating in rows:
        bias_indices = [index["user", user], index["movie", movie]]
        matrix[np.ix_(bias_indices, bias_indices)] += 1
        rhs[bias_indices] += rating - mean
    adjusted_means = mean + np.linalg.solve(matrix, rhs)
    return [
        (m, len(values), np.mean(values), adjusted_means[index["movie", m]])
        for m, values in ratings_by_movie.items()
    ]


def test_adjusted_ratings_match_exact_solution_with_hot_key(spark, as_if_large):
    rng = random.Random(13)
    movies = [0, 0, 1, 2, 3]
    rows = [
        (rng.randrange(50), rng.choice(movies), rng.randint(1, 10) / 2)
        for _ in range(900)
    ]
    actual = offsets.compute_adjusted_movie_ratings(
        make_movie_ratings_df(spark, [*rows, (1, 9, None)])
    )
    assert_rows_equal(actual, exact_adjusted_ratings(rows), tolerance=1e-6)


def test_adjusted_ratings_match_exact_solution_on_sample_data(spark):
    rows = run_duckdb_query(
        f"SELECT user_id, movie_id, rating FROM {NON_NULL_RATINGS}", get_sample_dir()
    )
    actual = queries.bias_adjusted_movie_ratings(spark, get_sample_dir())
    assert_rows_equal(actual, exact_adjusted_ratings(rows), tolerance=1e-7)


def test_product_predictions_use_available_biases_and_clip_to_rating_range(spark):
    def make_ratings_df(*rows):
        return make_table_from_tuples(
            spark, "product_ratings", "reviewer_id product_id rating", rows
        )

    train_rows = [
        ("fan", "poor", 5.0),
        ("critic", "fine", 5.0),
        ("critic", "poor", 2.0),
    ]
    test_df = make_ratings_df(
        ("fan", "fine"), ("Fan", "fine"), ("critic", "new"), ("new", "new")
    )
    actual = offsets.predict_product_ratings(
        make_ratings_df(*train_rows * 300), test_df
    )
    expected = [
        ("fan", False, 5.0),
        ("Fan", True, 5.0),
        ("critic", True, 3.0),
        ("new", True, 4.0),
    ]
    assert_rows_equal(
        actual.select("reviewer_id", "is_cold", "prediction"), expected, tolerance=0.02
    )


def test_product_predictions_cover_cold_start_rows_and_beat_baseline(spark):
    rows = run_duckdb_query(
        "SELECT reviewer_id, product_id, rating, "
        "('0x' || left(md5('42:' || reviewer_id || ':' || product_id), 8))::BIGINT % 100 < 80 "
        "FROM product_ratings WHERE reviewer_id != '' AND product_id != '' AND rating IS NOT NULL",
        get_sample_dir(),
    )
    reviewers, products, train_ratings, _ = zip(*[row for row in rows if row[3]])
    reviewers, products, mean = set(reviewers), set(products), np.mean(train_ratings)
    actual = queries.product_rating_predictions(spark, get_sample_dir()).collect()
    assert_rows_equal(
        [row[:4] for row in actual],
        [
            (u, p, r, u not in reviewers or p not in products)
            for u, p, r, is_train in rows
            if not is_train
        ],
    )
    assert all(1 <= row.prediction <= 5 for row in actual)
    baseline_rmse = rmse(row.rating - mean for row in actual)
    assert rmse(row.rating - row.prediction for row in actual) < 0.96 * baseline_rmse
