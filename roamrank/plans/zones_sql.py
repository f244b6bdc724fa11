"""DuckDB SQL equivalents of the zone queries."""

from roamrank.plans.shared_sql import (
    VALID_DISTANCE_TRIPS,
    SIDE_TOTAL_AGGS,
    TRIP_SIDES,
    TRIP_DISTANCE_M,
    build_active_day_mean_sql,
    time_of_day,
)


def _build_vertices_sql(zones_table: str) -> str:
    return f"""
    WITH features AS (
        SELECT *, if(geometry_json ->> 'type' = 'Polygon',
                     '[' || (geometry_json ->> 'coordinates') || ']',
                     geometry_json ->> 'coordinates')::JSON::DOUBLE[][][][] AS parts
        FROM {zones_table}
    ), polygons AS (
        SELECT feature_no, zone_name, generate_subscripts(parts, 1)::INT AS polygon_no,
               unnest(parts) AS polygon
        FROM features
    ), rings AS (
        SELECT * EXCLUDE (polygon), generate_subscripts(polygon, 1)::INT AS ring_no,
               unnest(polygon) AS ring
        FROM polygons
    )
    SELECT * EXCLUDE (ring), generate_subscripts(ring, 1)::INT AS vertex_no,
           unnest(ring)[1] AS lon, unnest(ring)[2] AS lat
    FROM rings"""


def _build_zone_lookup_sql(zones_table: str = "zones") -> str:
    """Build a ``lat, lon, zone_name`` subquery of trip points inside a zone, by winding number."""
    return f"""(
    WITH edges AS (
        SELECT feature_no, zone_name, polygon_no, ring_no, lon AS x1, lat AS y1,
               lead(lon) OVER ring AS x2, lead(lat) OVER ring AS y2
        FROM ({_build_vertices_sql(zones_table)})
        WINDOW ring AS (PARTITION BY feature_no, polygon_no, ring_no ORDER BY vertex_no)
        QUALIFY x2 IS NOT NULL
    ), turns AS (
        SELECT *, (x2 - x1) * (lat - y1) - (lon - x1) * (y2 - y1) AS turn
        FROM (SELECT DISTINCT lat, lon FROM {TRIP_SIDES})
        JOIN edges ON lat BETWEEN least(y1, y2) AND greatest(y1, y2)
    ), windings AS (
        SELECT lat, lon, feature_no, zone_name, polygon_no, ring_no,
               bool_or(turn = 0 AND lon BETWEEN least(x1, x2) AND greatest(x1, x2)) AS touches,
               count_if(y1 <= lat AND lat < y2 AND turn > 0)
                   != count_if(y2 <= lat AND lat < y1 AND turn < 0) AS surrounds
        FROM turns GROUP BY ALL
    )
    SELECT lat, lon, arg_min(zone_name, feature_no) AS zone_name FROM (
        SELECT lat, lon, feature_no, zone_name, polygon_no FROM windings GROUP BY ALL
        HAVING bool_or(ring_no = 1 AND surrounds)
           AND NOT bool_or(touches OR (ring_no > 1 AND surrounds))
    ) GROUP BY lat, lon)"""


def build_zoned_sides_sql(zones_table: str = "zones") -> str:
    return f"""(
    SELECT s.*, if(station_id IS NULL, NULL, z.zone_name) AS zone_name
    FROM {TRIP_SIDES} s LEFT JOIN {_build_zone_lookup_sql(zones_table)} z USING (lat, lon))"""


def build_busiest_zones_sql(zones_table: str) -> str:
    return f"""
    WITH zoned AS {build_zoned_sides_sql(zones_table)}, counts AS (
        SELECT side || 's' AS section, zone_name, count(*) AS n_trips FROM zoned GROUP BY ALL
        UNION ALL
        SELECT 'total', zone_name, count(*) FROM zoned WHERE zone_name IS NOT NULL
        GROUP BY ALL HAVING count(DISTINCT side) = 2
    )
    SELECT section,
           row_number() OVER (PARTITION BY section ORDER BY n_trips DESC, zone_name)::INT
               AS rank_no,
           zone_name, n_trips
    FROM counts QUALIFY rank_no <= 20"""


ZONE_VERTICES = _build_vertices_sql("zones")

STATION_ZONES = f"""
SELECT DISTINCT station_id, lat, lon, zone_name
FROM {TRIP_SIDES} LEFT JOIN {_build_zone_lookup_sql()} USING (lat, lon)
"""

STATION_ZONE_COUNTS = f"""
SELECT side, station_id, lat, lon, zone_name, count(*) AS n_trips FROM {build_zoned_sides_sql()} GROUP BY ALL
"""

ZONE_COUNTS = f"SELECT side, zone_name, count(*) AS n_trips FROM {build_zoned_sides_sql()} GROUP BY ALL"

ZONE_BALANCE = f"""
SELECT zone_name, {SIDE_TOTAL_AGGS}, count(side) AS n_total, n_ends - n_starts AS net_inflow
FROM (SELECT zone_name, side FROM {build_zoned_sides_sql()} UNION ALL SELECT zone_name, NULL FROM zones)
GROUP BY zone_name
"""

TWO_SIDED_TOTALS = f"""
SELECT * EXCLUDE (net_inflow) FROM ({ZONE_BALANCE})
WHERE zone_name IS NOT NULL AND n_starts > 0 AND n_ends > 0
"""

BUSIEST_ZONES = build_busiest_zones_sql("zones")

FLOW_MATRIX = f"""
WITH located AS {_build_zone_lookup_sql()}, flows AS (
    SELECT if(start_station_id IS NULL, NULL, a.zone_name) AS start_zone,
           if(end_station_id IS NULL, NULL, b.zone_name) AS end_zone,
           count(*) AS n_trips,
           avg({TRIP_DISTANCE_M}) FILTER (start_station_id != end_station_id) AS mean_m
    FROM trips
    LEFT JOIN located a ON a.lat = start_lat AND a.lon = start_lon
    LEFT JOIN located b ON b.lat = end_lat AND b.lon = end_lon
    GROUP BY ALL
)
SELECT start_zone, end_zone, n_trips,
       n_trips / sum(n_trips) OVER (PARTITION BY start_zone) AS share_of_starts, mean_m
FROM flows
"""

DISTANCE_STATS = f"""
SELECT zone_name, {time_of_day("start_time")} AS time_of_day, count(*) AS n_trips,
       max(distance_m) AS max_m, avg(distance_m) AS mean_m,
       if(stddev_samp(distance_m) < 0.001, 0, stddev_samp(distance_m)) AS stddev_m,
       median(distance_m) AS median_m
FROM {VALID_DISTANCE_TRIPS} LEFT JOIN {_build_zone_lookup_sql()} ON lat = start_lat AND lon = start_lon
WHERE start_time IS NOT NULL GROUP BY ALL
"""

WEEKDAY_PROFILE = f"""
SELECT zone_name, (dayofweek(start_time) + 1)::INT AS weekday, time_of_day,
       {build_active_day_mean_sql("start", "trip_date")}, {build_active_day_mean_sql("end", "trip_date")}
FROM {build_zoned_sides_sql()}
WHERE zone_name IS NOT NULL AND start_time IS NOT NULL AND side_time IS NOT NULL GROUP BY ALL
"""
