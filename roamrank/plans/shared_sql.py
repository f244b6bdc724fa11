"""SQL fragments shared by the DuckDB reference queries.

The queries favour readability over performance: they compare all pairs and test every edge.
The tests run them on small tables to validate the Spark results.
"""


def build_valid_point_sql(lat: str = "lat", lon: str = "lon") -> str:
    return f"({lat} BETWEEN -90 AND 90 AND {lon} BETWEEN -180 AND 180)"


def build_haversine_km_sql(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> str:
    return f"""CASE WHEN {build_valid_point_sql(lat_a, lon_a)} AND {build_valid_point_sql(lat_b, lon_b)} THEN
        2 * 6371 * asin(least(1, sqrt(
            pow(sin(radians({lat_b} - {lat_a}) / 2), 2)
            + cos(radians({lat_a})) * cos(radians({lat_b}))
              * pow(sin(radians({lon_b} - {lon_a}) / 2), 2)))) END"""


def time_of_day(time_col: str) -> str:
    return f"""CASE WHEN hour({time_col}) < 6 THEN 'night' WHEN hour({time_col}) < 12 THEN 'morning'
        WHEN hour({time_col}) < 18 THEN 'afternoon' WHEN hour({time_col}) < 24 THEN 'evening' END"""


def build_active_day_mean_sql(side: str, day_expr: str) -> str:
    return f"""count(*) FILTER (side = '{side}')
        / nullif(count(DISTINCT {day_expr}) FILTER (side = '{side}'), 0) AS mean_{side}s"""


TRIP_DISTANCE_M = (
    f"1000 * {build_haversine_km_sql('start_lat', 'start_lon', 'end_lat', 'end_lon')}"
)

VALID_DISTANCE_TRIPS = f"""(
    SELECT *, {TRIP_DISTANCE_M} AS distance_m FROM trips
    WHERE start_station_id != end_station_id AND distance_m IS NOT NULL)"""

TRIP_SIDES = f"""(
    SELECT *, side_time::DATE AS trip_date, {time_of_day("side_time")} AS time_of_day FROM (
        SELECT 'start' AS side, start_station_id AS station_id, start_station_name AS station_name,
               start_lat AS lat, start_lon AS lon, start_time AS side_time, start_time
        FROM trips
        UNION ALL
        SELECT 'end', end_station_id, end_station_name, end_lat, end_lon, stop_time, start_time
        FROM trips))"""

SIDE_TOTAL_AGGS = """count(*) FILTER (side = 'start') AS n_starts,
    count(*) FILTER (side = 'end') AS n_ends"""

MOVIE_GENRES = """(
    SELECT DISTINCT movie_id, title, genre
    FROM movies, unnest(string_split(genres, '|')) AS pieces(genre) WHERE genre != '')"""

NON_NULL_RATINGS = "(SELECT * FROM movie_ratings WHERE rating IS NOT NULL)"

SPLIT_RATINGS = f"""(
    SELECT *, if(('0x' || left(md5(concat('42:', user_id, ':', movie_id)), 8))::BIGINT % 100 < 80,
                 'train', 'test') AS subset
    FROM {NON_NULL_RATINGS})"""
