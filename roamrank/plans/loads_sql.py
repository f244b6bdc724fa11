"""DuckDB reference SQL for parsing raw input files and merging them into the target tables."""

from roamrank.plans.shared_sql import build_haversine_km_sql, build_valid_point_sql
from roamrank.sources import schemas

_TYPE_PATTERNS = {
    "int": r"[+-]?\d+",
    "bigint": r"[+-]?\d+",
    "double": r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d{1,2})?",
    "timestamp_ntz": r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?",
}


def _build_csv_parse_sql(
    lines_table: str, schema: schemas.Schema, first_line: int, null_text: str = ""
) -> str:
    select_exprs = []
    malformed_conditions = [f"len(fields) != {len(schema)}"]
    for position, (col_name, data_type) in enumerate(schema.items(), start=1):
        value_expr = field_expr = (
            f"nullif(nullif(fields[{position}], ''), '{null_text}')"
        )
        if data_type in _TYPE_PATTERNS:
            cast_expr = f"try_cast({field_expr} AS {data_type.removesuffix('_ntz')})"
            value_expr = f"if(regexp_full_match({field_expr}, '{_TYPE_PATTERNS[data_type]}'), {cast_expr}, NULL)"
            malformed_conditions.append(
                f"({field_expr} IS NOT NULL AND {col_name} IS NULL)"
            )
        select_exprs.append(f"{value_expr} AS {col_name}")
    return f"""
    SELECT line_id, {", ".join(select_exprs)}, {" OR ".join(malformed_conditions)} AS malformed FROM (
        SELECT line_id, list_transform(
            regexp_extract_all(',' || raw_line, ',("(?:[^"]|"")*"|[^,]*)', 1),
            lambda f: if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)) AS fields
        FROM {lines_table} WHERE raw_line != '' AND line_no >= {first_line})"""


def _build_json_column_sql(col_name: str, data_type: str) -> str:
    json_path = f"'$.{schemas.CATALOG_FIELDS.get(col_name, col_name)}'"
    if data_type == "string":
        return f"record ->> {json_path} AS {col_name}"
    return f"if(json_type(record, {json_path}) = 'ARRAY', record -> {json_path}, NULL)::VARCHAR[] AS {col_name}"


def _build_normalized_place_sql(table_alias: str) -> str:
    return ", ".join(
        (
            f"nullif({table_alias}.{col_name}, '')"
            if data_type == "string"
            else f"{table_alias}.{col_name}"
        )
        for col_name, data_type in schemas.PLACES.items()
    )


_CATALOG_JSON_RECORDS = """(
    SELECT line_id, if(json_valid(raw_line) AND trim(raw_line) LIKE '{%', raw_line, NULL)::JSON
               AS record
    FROM catalog_lines WHERE raw_line != '')"""

PARSED_PLACES = _build_csv_parse_sql("place_lines", schemas.PLACES, first_line=1)

PARSED_TRIPS = _build_csv_parse_sql(
    "trip_lines", schemas.TRIPS, first_line=2, null_text="NULL"
)

PARSED_CATALOG = f"""
SELECT line_id, {", ".join(_build_json_column_sql(*column) for column in schemas.PRODUCTS.items())},
       record IS NULL
       OR coalesce(json_type(record, '$.also_buy'), 'NULL') NOT IN ('ARRAY', 'NULL')
       OR coalesce(json_type(record, '$.also_viewed'), 'NULL') NOT IN ('ARRAY', 'NULL') AS malformed
FROM {_CATALOG_JSON_RECORDS}
"""

INFERRED_RATING_SCHEMAS = f"""
WITH fields AS (
    SELECT file_name, line_no, generate_subscripts(parts, 1)::INT AS column_no,
           unnest(list_transform(parts, lambda f: if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)))
               AS field
    FROM (SELECT *, regexp_extract_all(',' || raw_line, ',("(?:[^"]|"")*"|[^,]*)', 1) AS parts
          FROM rating_lines WHERE raw_line != '')
), typed AS (
    SELECT file_name, column_no, count(*) AS n_values,
           bool_and(regexp_full_match(field, '{_TYPE_PATTERNS["int"]}')) AS whole,
           CASE WHEN whole AND bool_and(try_cast(field AS INT) IS NOT NULL) THEN 'int'
                WHEN whole AND bool_and(try_cast(field AS BIGINT) IS NOT NULL) THEN 'bigint'
                WHEN bool_and(regexp_full_match(field, '{_TYPE_PATTERNS["double"]}')) THEN 'double'
           END AS number_type
    FROM fields WHERE line_no != 1 AND field != '' GROUP BY file_name, column_no
)
SELECT file_name, column_no, field AS column_name,
       coalesce(number_type, 'string') AS inferred_type, coalesce(n_values, 0) AS n_values
FROM fields LEFT JOIN typed USING (file_name, column_no) WHERE line_no = 1
"""

TRIP_VERDICTS = f"""
SELECT start_time::DATE AS trip_date,
       CASE WHEN start_time IS NULL OR stop_time IS NULL THEN 'missing_time'
            WHEN stop_time < start_time THEN 'stop_before_start'
            WHEN start_station_id IS NULL OR end_station_id IS NULL THEN 'missing_station'
            WHEN ({build_valid_point_sql("start_lat", "start_lon")} AND {build_valid_point_sql("end_lat", "end_lon")}) IS NOT TRUE
                 OR (start_lat = 0 AND start_lon = 0) OR (end_lat = 0 AND end_lon = 0)
                 THEN 'bad_coordinates'
            WHEN copy_no = 1 THEN 'ok' ELSE 'repeat' END AS verdict,
       count(*) AS n_rows
FROM (SELECT *, row_number() OVER (PARTITION BY {", ".join(schemas.TRIPS)}) AS copy_no FROM trips)
GROUP BY ALL
"""

LOADED_TRIP_COUNTS = f"""
WITH added AS (
    SELECT * EXCLUDE (line_id, malformed) FROM ({PARSED_TRIPS}) WHERE NOT malformed
    EXCEPT SELECT * FROM trips
)
SELECT start_time::DATE AS trip_date, count(*) FILTER (NOT is_new) AS n_before,
       count(*) FILTER (is_new) AS n_added, count(*) AS n_after
FROM (SELECT start_time, false AS is_new FROM trips UNION ALL SELECT start_time, true FROM added)
GROUP BY ALL
"""

MERGED_RATINGS = f"""
SELECT DISTINCT ON (user_id, movie_id) user_id, movie_id, rating, rated_epoch,
       if(line_id IS NULL, 'stored', 'delivered') AS origin
FROM (
    SELECT * FROM movie_ratings WHERE rating IS NOT NULL
    UNION ALL BY NAME
    SELECT * FROM ({_build_csv_parse_sql("rating_lines", {**schemas.MOVIE_RATINGS, "rated_epoch": "int"}, 2)})
    WHERE NOT malformed AND rating BETWEEN 0.5 AND 5 AND COLUMNS(*) IS NOT NULL
) ORDER BY rated_epoch DESC, line_id DESC NULLS LAST, rating DESC
"""

MERGED_CATALOG = f"""
SELECT DISTINCT ON (product_id) product_id, title, brand, price,
       CASE WHEN line_id IS NULL THEN 'kept'
            WHEN product_id IN (SELECT product_id FROM products) THEN 'replaced'
            ELSE 'inserted' END AS outcome
FROM (
    SELECT * FROM products
    UNION ALL BY NAME
    SELECT * FROM ({PARSED_CATALOG})
    WHERE line_id IN (SELECT line_id FROM {_CATALOG_JSON_RECORDS} WHERE json_type(record, '$.asin') = 'VARCHAR')
) WHERE product_id != '' ORDER BY line_id DESC NULLS LAST, title, brand, price
"""

MERGED_PLACES = f"""
WITH merged AS (
    SELECT DISTINCT ON (place_id) * FROM (
        SELECT * FROM places
        UNION ALL BY NAME
        SELECT * FROM ({PARSED_PLACES}) WHERE NOT malformed AND place_id IS NOT NULL
    ) ORDER BY line_id DESC NULLS LAST
)
SELECT m.place_id, m.place_name, m.seats_count, m.lat, m.lon,
       CASE WHEN p.place_id IS NULL THEN 'inserted'
            WHEN ({_build_normalized_place_sql("m")}) IS DISTINCT FROM ({_build_normalized_place_sql("p")})
            THEN 'updated' ELSE 'unchanged' END AS outcome,
       if(outcome = 'updated', {build_haversine_km_sql("p.lat", "p.lon", "m.lat", "m.lon")}, NULL) AS moved_km
FROM merged m LEFT JOIN places p ON p.place_id = m.place_id
"""
