"""DuckDB reference SQL for the genre queries."""

from roamrank.plans.shared_sql import MOVIE_GENRES, NON_NULL_RATINGS

SELECTED_GENRE_FILTER = "genre IN ('Drama', 'Comedy', 'Musical')"


def build_movie_stats_sql(ratings_table: str) -> str:
    return f"""
    SELECT genre, movie_id, title, avg(rating) AS average_rating, count(rating) AS num_ratings
    FROM {ratings_table} JOIN {MOVIE_GENRES} USING (movie_id) GROUP BY ALL HAVING num_ratings > 10"""


def build_top_ten_sql(order_by: str, ratings_table: str = "movie_ratings") -> str:
    return f"""
    SELECT genre, row_number() OVER (PARTITION BY genre ORDER BY {order_by}, movie_id)::INT AS rank_no,
           movie_id, title, num_ratings, average_rating
    FROM ({build_movie_stats_sql(ratings_table)}) QUALIFY rank_no <= 10"""


ALL_GENRES = f"SELECT * FROM {MOVIE_GENRES}"

SELECTED_GENRES = f"SELECT * FROM {MOVIE_GENRES} WHERE {SELECTED_GENRE_FILTER}"

GENRE_COUNTS = f"""
SELECT genre, row_number() OVER (ORDER BY count(*) DESC, genre)::INT AS rank_no,
       count(*) AS n_movies
FROM ({SELECTED_GENRES}) GROUP BY genre
"""

GENRE_RATINGS = f"""
SELECT genre, movie_id, title, user_id, rating
FROM movie_ratings JOIN ({SELECTED_GENRES}) USING (movie_id)
"""

MOVIE_STATS = build_movie_stats_sql("movie_ratings")

MOST_RATED = build_top_ten_sql("num_ratings DESC")

LEAST_RATED = build_top_ten_sql("num_ratings")

BEST_RATED = build_top_ten_sql("average_rating DESC")

WORST_RATED = build_top_ten_sql("average_rating")

RATING_TREND = f"""
WITH years AS (
    SELECT genre, year(make_timestamp(rated_epoch * 1000000))::INT AS rating_year,
           count(*) AS num_ratings, count(DISTINCT movie_id) AS n_movies,
           avg(rating) AS average_rating
    FROM {NON_NULL_RATINGS} JOIN {MOVIE_GENRES} USING (movie_id) GROUP BY ALL
)
SELECT this.*, earlier.average_rating AS previous_average
FROM years this
LEFT JOIN years earlier ON earlier.genre = this.genre AND earlier.rating_year = this.rating_year - 1
"""

BEST_UNSEEN = f"""
WITH favourites AS (
    SELECT user_id, genre FROM {NON_NULL_RATINGS} JOIN {MOVIE_GENRES} USING (movie_id) GROUP BY user_id, genre
    QUALIFY row_number() OVER (
        PARTITION BY user_id ORDER BY count(DISTINCT movie_id) DESC, genre) = 1
)
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY average_rating DESC, movie_id)::INT
           AS rank_no,
       genre, movie_id, average_rating
FROM favourites JOIN ({MOVIE_STATS}) USING (genre) ANTI JOIN {NON_NULL_RATINGS} USING (user_id, movie_id)
QUALIFY rank_no <= 10
"""
