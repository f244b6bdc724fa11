"""DuckDB reference SQL for the place queries."""

from roamrank.plans.shared_sql import build_haversine_km_sql, build_valid_point_sql

_PAIRS = f"""(
    SELECT a.place_id AS id_a, b.place_id AS id_b, a.place_name AS name_a, b.place_name AS name_b,
           {build_haversine_km_sql("a.lat", "a.lon", "b.lat", "b.lon")} AS distance_km
    FROM places a, places b WHERE a.place_id != b.place_id AND distance_km IS NOT NULL)"""

DISTANCE_TO_POINT = f"""
SELECT place_id, place_name, {build_haversine_km_sql("lat", "lon", "55.751244e0", "37.618423e0")} AS distance_km
FROM places
"""

NEAREST_PLACES = f"""
SELECT row_number() OVER (ORDER BY round(distance_km, 6), place_id)::INT AS rank_no, *
FROM ({DISTANCE_TO_POINT}) WHERE distance_km IS NOT NULL QUALIFY rank_no <= 10
"""

PAIRS_WITHIN_RADIUS = (
    f"SELECT * FROM {_PAIRS} WHERE id_a < id_b AND round(distance_km, 6) <= 0.1"
)


def _build_top_ten_pairs_sql(sort_direction: str) -> str:
    order_clause = f"ORDER BY round(distance_km, 6) {sort_direction}, id_a, id_b"
    return f"""
    SELECT row_number() OVER ({order_clause})::INT AS rank_no, id_a, id_b, distance_km, name_a, name_b
    FROM (SELECT * FROM {_PAIRS} WHERE id_a < id_b {order_clause} LIMIT 10)"""


CLOSEST_PAIRS = _build_top_ten_pairs_sql("ASC")

FARTHEST_PAIRS = _build_top_ten_pairs_sql("DESC")

EXTREME_PAIRS = f"""
SELECT 'closest' AS kind, * FROM ({CLOSEST_PAIRS})
UNION ALL SELECT 'farthest', * FROM ({FARTHEST_PAIRS})
"""

DISTRICT_EXTREME_PAIRS = f"""
WITH located AS (
    SELECT *, count(*) OVER (PARTITION BY adm_area, district) AS n_places
    FROM places WHERE {build_valid_point_sql()}
)
SELECT adm_area, district, kind, a.n_places, a.place_id AS id_a, b.place_id AS id_b,
       {build_haversine_km_sql("a.lat", "a.lon", "b.lat", "b.lon")} AS distance_km
FROM located a JOIN located b USING (adm_area, district),
     (VALUES ('closest', 1), ('farthest', -1)) kinds(kind, sign)
WHERE a.place_id < b.place_id
QUALIFY row_number() OVER (
    PARTITION BY adm_area, district, kind ORDER BY sign * round(distance_km, 6), id_a, id_b) = 1
"""

NEAREST_NEIGHBOURS = f"""
SELECT id_a AS place_id,
       row_number() OVER (PARTITION BY id_a ORDER BY round(distance_km, 6), id_b)::INT AS rank_no,
       id_b AS neighbour_id, distance_km
FROM {_PAIRS} QUALIFY rank_no <= 10
"""

DENSITY_CLUSTERS = f"""
WITH RECURSIVE
near AS (SELECT id_a, id_b FROM {_PAIRS} WHERE round(distance_km, 6) <= 0.1),
cores AS (SELECT id_a AS place_id FROM near GROUP BY id_a HAVING count(*) >= 4),
reached(place_id, origin) AS (
    SELECT place_id, place_id FROM cores
    UNION
    SELECT id_b, origin FROM reached JOIN near ON id_a = reached.place_id
    WHERE id_b > origin AND id_b IN (FROM cores)
),
clusters AS (SELECT place_id, min(origin) AS own FROM reached GROUP BY place_id),
touching AS (
    SELECT id_a AS place_id, min(own) AS touched
    FROM near JOIN clusters ON id_b = clusters.place_id GROUP BY id_a
)
SELECT place_id,
       CASE WHEN own IS NOT NULL THEN 'core' WHEN touched IS NOT NULL THEN 'border'
            ELSE 'noise' END AS kind,
       coalesce(own, touched) AS cluster_id
FROM places LEFT JOIN clusters USING (place_id) LEFT JOIN touching USING (place_id)
WHERE {build_valid_point_sql()}
"""

VENUES = f"""
WITH RECURSIVE
named AS (
    SELECT place_id, lower(trim(place_name, ' ')) AS name, lat, lon
    FROM places WHERE name != '' AND (lat != 0 OR lon != 0)
),
matches AS (
    SELECT a.place_id AS id_a, b.place_id AS id_b FROM named a JOIN named b USING (name)
    WHERE round({build_haversine_km_sql("a.lat", "a.lon", "b.lat", "b.lon")}, 6) <= 0.025
),
reached(place_id, origin) AS (
    SELECT place_id, place_id FROM places
    UNION
    SELECT id_b, origin FROM reached JOIN matches ON id_a = reached.place_id WHERE id_b > origin
)
SELECT place_id, min(origin) AS venue_id, count(*) OVER (PARTITION BY venue_id) AS n_entries
FROM reached GROUP BY place_id
"""
