"""DuckDB SQL equivalents of the similarity queries."""

from roamrank.plans.shared_sql import NON_NULL_RATINGS, SPLIT_RATINGS


def _build_cosine_ctes(ratings_table: str) -> str:
    """Build the CTEs ``cells`` (one row per user and movie) and ``cosines`` (per movie pair)."""
    return f"""
    cells AS (SELECT user_id, movie_id, avg(rating) AS value FROM {ratings_table} GROUP BY ALL),
    measured AS (
        SELECT *, count(*) OVER movie AS n_raters, sqrt(sum(value * value) OVER movie) AS norm
        FROM cells WINDOW movie AS (PARTITION BY movie_id)
    ),
    cosines AS (
        SELECT a.movie_id, b.movie_id AS other_id, least(a.n_raters, b.n_raters) AS fewest_raters,
               count(*) AS n_shared, sum(a.value * b.value) / max(a.norm * b.norm) AS similarity
        FROM measured a JOIN measured b USING (user_id) WHERE a.movie_id != b.movie_id GROUP BY ALL
    )"""


SIMILARITY_TO_TARGET = f"""
WITH {_build_cosine_ctes(NON_NULL_RATINGS)}
SELECT other_id AS movie_id, n_shared, similarity FROM cosines WHERE cosines.movie_id = 589
"""

MEAN_VECTOR_SIMILARITY = f"""
SELECT movie_id, avg(rating) AS mean_rating, target_rating,
       sign(avg(rating) * target_rating)::DOUBLE AS similarity
FROM {NON_NULL_RATINGS}, (
    SELECT rating AS target_rating FROM {NON_NULL_RATINGS} WHERE movie_id = 589
    ORDER BY user_id, rated_epoch, rating LIMIT 1
) GROUP BY movie_id, target_rating
"""

SIMILAR_MOVIES = f"""
WITH {_build_cosine_ctes(NON_NULL_RATINGS)}
SELECT movie_id,
       row_number() OVER (PARTITION BY movie_id ORDER BY round(similarity, 6) DESC, other_id)::INT
           AS rank_no,
       other_id AS similar_movie_id, n_shared, similarity
FROM cosines WHERE fewest_raters > 10 QUALIFY rank_no <= 10
"""

NEIGHBOUR_PREDICTIONS = f"""
WITH train AS (FROM {SPLIT_RATINGS} WHERE subset = 'train'),
{_build_cosine_ctes("train")},
wanted AS (
    SELECT user_id, movie_id, avg(rating) AS rating
    FROM {SPLIT_RATINGS} WHERE subset = 'test' GROUP BY ALL
),
neighbours AS (
    SELECT w.user_id, w.movie_id, similarity, value
    FROM wanted w
    JOIN cells own ON own.user_id = w.user_id
    JOIN cosines c ON c.movie_id = w.movie_id AND c.other_id = own.movie_id
    QUALIFY row_number() OVER (
        PARTITION BY w.user_id, w.movie_id ORDER BY round(similarity, 6) DESC, other_id) <= 10
)
SELECT user_id, movie_id, rating, count(similarity)::INT AS n_neighbours,
       coalesce(sum(similarity * value) / sum(similarity), (SELECT avg(rating) FROM train))
           AS prediction
FROM wanted LEFT JOIN neighbours USING (user_id, movie_id) GROUP BY user_id, movie_id, rating
"""
