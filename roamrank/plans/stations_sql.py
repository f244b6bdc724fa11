"""DuckDB SQL equivalents of the station queries."""

from roamrank.plans.shared_sql import (
    TRIP_SIDES,
    build_haversine_km_sql,
    build_active_day_mean_sql,
    build_valid_point_sql,
)

_SIDE_MEAN_AGGS = f"{build_active_day_mean_sql('start', 'trip_date')}, {build_active_day_mean_sql('end', 'trip_date')}"

LOCATIONS = f"SELECT DISTINCT side, station_id, lat, lon FROM {TRIP_SIDES}"

LOCATION_COUNTS = f"""
SELECT side, station_id, lat, lon, count(*) AS n_trips FROM {TRIP_SIDES} GROUP BY ALL
"""

DIRECTORY = f"""
SELECT station_id, lat, lon,
       first(station_name ORDER BY side_time DESC, station_name)
           FILTER (station_name IS NOT NULL) AS station_name,
       count(*) AS n_events, min(side_time) AS first_seen, max(side_time) AS last_seen,
       row_number() OVER (PARTITION BY station_id ORDER BY max(side_time) DESC, lat, lon) = 1
           AS is_current
FROM {TRIP_SIDES} WHERE station_id IS NOT NULL AND side_time IS NOT NULL AND {build_valid_point_sql()}
GROUP BY station_id, lat, lon
"""

SNAPPED_POINTS = f"""
WITH points AS (
    SELECT station_id, lat, lon, count(*) AS n_points FROM {TRIP_SIDES} WHERE {build_valid_point_sql()} GROUP BY ALL
)
SELECT p.lat, p.lon, p.n_points, s.station_id,
       1000 * {build_haversine_km_sql("p.lat", "p.lon", "s.lat", "s.lon")} AS distance_m
FROM points p LEFT JOIN points s ON s.station_id IS NOT NULL
WHERE p.station_id IS NULL
QUALIFY row_number() OVER (
    PARTITION BY p.lat, p.lon ORDER BY round(distance_m, 3), s.station_id) = 1
"""

DAILY_COUNTS = f"""
SELECT side, station_id, trip_date, count(*) AS n_trips
FROM {TRIP_SIDES} WHERE side_time IS NOT NULL GROUP BY ALL
"""

DAILY_MEANS = f"""
SELECT station_id, {_SIDE_MEAN_AGGS}
FROM {TRIP_SIDES} WHERE station_id IS NOT NULL AND side_time IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT side) = 2
"""

TIME_OF_DAY_MEANS = f"""
SELECT side, station_id, time_of_day, count(*) / count(DISTINCT trip_date) AS mean_trips
FROM {TRIP_SIDES} WHERE side_time IS NOT NULL GROUP BY ALL
"""

TIME_OF_DAY_PROFILE = f"""
SELECT side, station_id, time_of_day, lat, lon, mean_trips
FROM ({TIME_OF_DAY_MEANS}) LEFT JOIN ({LOCATIONS}) USING (side, station_id)
"""

WEEKDAY_MEANS = f"""
SELECT (dayofweek(start_time) + 1)::INT AS weekday, station_id, time_of_day, {_SIDE_MEAN_AGGS}
FROM {TRIP_SIDES} WHERE station_id IS NOT NULL AND side_time IS NOT NULL AND weekday IN (1, 4)
GROUP BY ALL HAVING count(DISTINCT side) = 2
"""

HEATMAP_POINTS = f"""
SELECT time_of_day, station_id, lat, lon, mean_trips AS mean_starts
FROM ({TIME_OF_DAY_PROFILE}) WHERE side = 'start' AND {build_valid_point_sql()}
"""
