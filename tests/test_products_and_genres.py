import pytest

from roamrank.operators import genres, products, recommendations
from roamrank.plans import genres as queries
from roamrank.plans.shared_sql import MOVIE_GENRES, NON_NULL_RATINGS
from tests.support import (
    assert_rows_equal,
    run_duckdb_query,
    make_table_from_dicts,
    get_sample_dir,
    make_table_from_tuples,
)


def product_ratings(spark, ratings_by_product):
    rows = [
        (product, rating)
        for product, ratings in ratings_by_product.items()
        for rating in ratings
    ]
    return make_table_from_tuples(spark, "product_ratings", "product_id rating", rows)


def movies(spark, *genre_lists):
    return make_table_from_tuples(
        spark, "movies", "movie_id genres", enumerate(genre_lists, start=1)
    )


def movie_ratings(spark, rows):
    return make_table_from_tuples(
        spark, "movie_ratings", "user_id movie_id rating rated_epoch", rows
    )


def test_low_ratings_drop_empty_titles_but_keep_null_titles(spark, any_size):
    ratings_by_product = {"a": [1.0, 1.0, 2.0, 3.0, None]}
    ratings_by_product |= dict.fromkeys(["b", "c", "d", "x", "", None], [1.0])
    titles = [
        ("a", "T"),
        ("a", "T"),
        ("b", ""),
        ("c", None),
        ("d", " "),
        ("", "E"),
        (None, "N"),
    ]
    tables = product_ratings(spark, ratings_by_product), make_table_from_tuples(
        spark, "products", "product_id title", titles
    )
    assert_rows_equal(
        products.get_low_ratings_with_titles(*tables).select("rating", "title"),
        [(1.0, "T")] * 4 + [(2.0, "T")] * 2 + [(1.0, None), (1.0, " ")],
    )
    expected = [(1, 1.0, " "), (2, 1.0, "T"), (3, 1.0, None), (4, 2.0, "T")]
    assert_rows_equal(products.rank_lowest_rated_titles(*tables), expected)


def test_duplicate_catalog_rows_do_not_fan_out_ratings(spark):
    ratings_df = product_ratings(
        spark, {"a": [1.0] * 10, "b": [2.0] * 9 + [5.0] * 3, "x": [1.0] * 11}
    )
    rows = [
        ("a", "A", " Acme "),
        ("a", "A", "zeta"),
        ("b", "", "ACME"),
        ("b", "b", None),
    ]
    catalog_df = make_table_from_tuples(
        spark, "products", "product_id title brand", [*rows, ("c", None, " ")]
    )
    assert_rows_equal(
        products.rank_products_by_lowest_mean(ratings_df, catalog_df),
        [(1, "b", "b", 2.75, 12, 9)],
    )
    expected = [("acme", 2, 22, 43 / 22, 19 / 22), (None, 1, 0, None, None)]
    assert_rows_equal(products.summarize_brands(ratings_df, catalog_df), expected)


def test_alternatives_require_catalog_entry_enough_ratings_and_higher_mean(
    spark, any_size
):
    ratings_by_product = {
        "poor": [2.0],
        "lone": [1.0],
        "thin": [5.0] * 10,
        "equal": [2.0] * 11,
    }
    ratings_by_product |= {"b": [4.0] * 11, "a": [4.0] * 12, "unlisted": [5.0] * 11}
    catalog = [
        {"product_id": product}
        for product in ratings_by_product
        if product != "unlisted"
    ]
    catalog.append(
        {"product_id": "poor", "also_buy": ["b", "b", None, "unlisted", "thin"]}
    )
    catalog.append({"product_id": "poor", "also_viewed": ["a", "b", "equal", "poor"]})
    tables = product_ratings(spark, ratings_by_product), make_table_from_dicts(
        spark, "products", catalog
    )
    assert_rows_equal(
        products.find_better_alternatives(*tables),
        [
            ("poor", 2.0, 2, "a", 4.0),
            ("lone", 1.0, 0, None, None),
            ("equal", 2.0, 0, None, None),
        ],
    )


def test_copurchase_groups_ignore_products_missing_from_catalog(spark, any_size):
    rows = [
        ("c", ["b", "x"]),
        ("b", None),
        ("a", ["b", "a"]),
        ("d", ["x", None]),
        ("", ["a", "d"]),
    ]
    catalog_df = make_table_from_tuples(spark, "products", "product_id also_buy", rows)
    ratings_df = product_ratings(spark, {"a": [1.0], "c": [4.0, 4.0], "x": [5.0]})
    expected = [*[(product, "a", 3, 3.0) for product in "abc"], ("d", "d", 1, None)]
    assert_rows_equal(products.find_copurchase_groups(ratings_df, catalog_df), expected)


def test_genres_are_exact_distinct_and_non_empty(spark):
    exploded_df = genres.explode_genres(
        movies(spark, "Drama|drama| Drama||Drama", None, "", "(none)")
    )
    assert_rows_equal(
        exploded_df.drop("title"),
        [(1, "Drama"), (1, "drama"), (1, " Drama"), (4, "(none)")],
    )


def test_rankings_require_more_than_ten_ratings_and_break_ties_by_id(spark):
    rows = (
        [(1, movie, 3.0) for movie in range(2, 14)] * 11
        + [(1, 1, 3.0)] * 10
        + [(1, 1, None)]
    )
    stats_df = genres.movie_stats(
        movie_ratings(spark, rows), movies(spark, *["Drama"] * 13)
    )
    assert_rows_equal(
        genres.rank_movies_by_genre(stats_df).select("section", "rank_no", "movie_id"),
        [
            (section, rank, rank + 1)
            for section in genres.RANKINGS
            for rank in range(1, 11)
        ],
    )


def test_rating_trend_compares_only_with_previous_calendar_year(spark):
    year_seconds = 366 * 86_400
    rows = [(1, 1, 1.0, 0), (1, 1, 2.0, year_seconds), (1, 1, 3.0, 3 * year_seconds)]
    trend_df = genres.rating_trend(movie_ratings(spark, rows), movies(spark, "Drama"))
    expected = [(1970, None), (1971, 1.0), (1973, None)]
    assert_rows_equal(trend_df.select("rating_year", "previous_average"), expected)


def test_genre_recommendations_skip_already_rated_movies(spark, any_size):
    rows = [(1, movie, 5.5 - movie / 2) for movie in range(1, 9)]
    rows += [(2, movie, 5.5 - movie / 2) for movie in (1, 2, 4)] + [
        (2, 3, None),
        (3, 99, 1.0),
    ]
    actual = recommendations.recommend_by_favourite_genre(
        movie_ratings(spark, rows),
        movies(spark, *["Drama|Crime"] * 8),
        k=2,
        more_than=0,
    )
    assert_rows_equal(actual, [(2, 1, "Crime", 3, 4.0), (2, 2, "Crime", 5, 3.0)])


def test_approx_audience_counts_distinct_users(spark):
    rows = [(2**40, 1, 3.0, 0)] * 2 + [(2**40, 2, 3.0, -1), (0, 2, 1.0, -1)]
    rows += [(5, 1, None, 0), (6, 3, 3.0, 0), (7, 99, 3.0, 0)]
    tables = movie_ratings(spark, rows), movies(spark, "Drama|Drama", "Drama", None)
    expected = [
        ("Drama", "1970", 2, 1),
        ("Drama", "1969", 2, 2),
        ("Drama", "all", 4, 2),
    ]
    assert_rows_equal(genres.approx_audience(*tables), expected)


def test_approx_audience_is_within_tolerance(spark):
    data_dir = get_sample_dir("sf0.1")
    exact_counts = run_duckdb_query(
        "SELECT genre, coalesce(period, 'all'), count(*), count(DISTINCT user_id) FROM ("
        "SELECT *, year(make_timestamp(rated_epoch * 1000000))::VARCHAR AS period "
        f"FROM {NON_NULL_RATINGS} JOIN {MOVIE_GENRES} USING (movie_id)) GROUP BY genre, ROLLUP (period)",
        data_dir,
    )
    actual = {
        row[:2]: row[2:]
        for row in queries.approx_genre_audience(spark, data_dir).collect()
    }
    assert actual == {
        row[:2]: (row[2], pytest.approx(row[3], rel=0.05, abs=2))
        for row in exact_counts
    }
