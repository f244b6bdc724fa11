"""DuckDB reference SQL for the reports."""

from roamrank.plans import (
    genres_sql,
    places_sql,
    products_sql,
    similarity_sql,
    zones_sql,
)
from roamrank.plans.shared_sql import (
    VALID_DISTANCE_TRIPS,
    TRIP_SIDES,
    build_active_day_mean_sql,
)

PLACE_DISTANCES = f"""
SELECT 'nearest' AS section, rank_no, place_id AS id_a, place_name AS name_a,
       NULL AS id_b, NULL AS name_b, distance_km
FROM ({places_sql.NEAREST_PLACES})
UNION ALL
SELECT kind, rank_no, id_a, name_a, id_b, name_b, distance_km FROM ({places_sql.EXTREME_PAIRS})
"""

PRODUCT_RATINGS = f"""
SELECT 'mean' AS section, 1 AS rank_no, avg(rating) AS rating, NULL AS title FROM product_ratings
UNION ALL SELECT 'lowest', * FROM ({products_sql.LOWEST_RATED_TITLES})
"""

SIMILAR_MOVIES = f"""
SELECT row_number() OVER (ORDER BY round(similarity, 6) DESC, movie_id)::INT AS rank_no,
       movie_id, title, similarity
FROM ({similarity_sql.SIMILARITY_TO_TARGET}) JOIN movies USING (movie_id) QUALIFY rank_no <= 10
"""

ZONE_TRAFFIC = zones_sql.build_busiest_zones_sql("""(
    SELECT zone_name, min(feature_no) AS feature_no,
           arg_max(geometry_json, zones.feature_no) AS geometry_json
    FROM zones GROUP BY zone_name)""")

TRIP_DISTANCES = f"""
SELECT count(*) AS n_trips, max(distance_m) AS max_m, avg(distance_m) AS mean_m,
       stddev_samp(distance_m) AS stddev_m, median(distance_m) AS median_m
FROM {VALID_DISTANCE_TRIPS}
"""

STATION_TRAFFIC = f"""
WITH timed AS (FROM {TRIP_SIDES} WHERE start_time IS NOT NULL AND side_time IS NOT NULL), sections AS (
    SELECT 'daily' AS section, * REPLACE ('all' AS time_of_day) FROM timed
    UNION ALL SELECT 'time_of_day', * FROM timed
    UNION ALL SELECT lower(dayname(start_time)), * FROM timed
              WHERE dayname(start_time) IN ('Wednesday', 'Sunday')
)
SELECT strftime(start_time, '%Y-%m') AS trip_month, section, station_id, time_of_day,
       {build_active_day_mean_sql("start", "day(side_time)")}, {build_active_day_mean_sql("end", "day(side_time)")}
FROM sections GROUP BY trip_month, section, station_id, time_of_day
HAVING section = 'time_of_day' OR (station_id IS NOT NULL AND count(DISTINCT side) = 2)
"""

GENRE_RANKINGS = f"""
SELECT * FROM (
    SELECT 'count' AS section, * FROM ({genres_sql.GENRE_COUNTS})
    UNION ALL BY NAME SELECT 'most_rated' AS section, * FROM ({genres_sql.MOST_RATED})
    UNION ALL BY NAME SELECT 'least_rated' AS section, * FROM ({genres_sql.LEAST_RATED})
    UNION ALL BY NAME SELECT 'best' AS section, * FROM ({genres_sql.BEST_RATED})
    UNION ALL BY NAME SELECT 'worst' AS section, * FROM ({genres_sql.WORST_RATED})
) WHERE {genres_sql.SELECTED_GENRE_FILTER}
"""
