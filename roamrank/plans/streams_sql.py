"""DuckDB SQL for the expected results of the streaming jobs after a full backfill."""

from roamrank.plans import genres_sql, products_sql, zones_sql
from roamrank.plans.shared_sql import (
    VALID_DISTANCE_TRIPS,
    NON_NULL_RATINGS,
    SIDE_TOTAL_AGGS,
    TRIP_SIDES,
)

_CURRENT_RATINGS = f"""(
    SELECT DISTINCT ON (user_id, movie_id) * FROM {NON_NULL_RATINGS} ORDER BY rated_epoch DESC, rating DESC)"""

STATION_TRAFFIC = f"""
SELECT station_id, trip_date, time_of_day, {SIDE_TOTAL_AGGS}
FROM {TRIP_SIDES} WHERE station_id IS NOT NULL AND side_time IS NOT NULL GROUP BY ALL
"""

ZONE_TRAFFIC = f"""
SELECT zone_name, date_trunc('hour', side_time) AS hour_start, {SIDE_TOTAL_AGGS}
FROM {zones_sql.build_zoned_sides_sql()} WHERE side_time IS NOT NULL GROUP BY ALL
"""

DISTANCE_STATS = f"""
SELECT start_time::DATE AS trip_date, count(*) AS n_trips, max(distance_m) AS max_m,
       avg(distance_m) AS mean_m, stddev_samp(distance_m) AS stddev_m
FROM (SELECT DISTINCT * FROM {VALID_DISTANCE_TRIPS}) WHERE start_time IS NOT NULL GROUP BY ALL
"""

GENRE_LEADERBOARD = f"""
SELECT * FROM ({genres_sql.build_top_ten_sql("average_rating DESC", _CURRENT_RATINGS)})
WHERE {genres_sql.SELECTED_GENRE_FILTER}
"""

LOW_RATING_FEED = f"""
SELECT DISTINCT product_id, reviewer_id, rating, rated_epoch, title
FROM product_ratings LEFT JOIN {products_sql.PRODUCT_TITLES} USING (product_id)
WHERE rating < 3 AND product_id != ''
"""
