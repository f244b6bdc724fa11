"""Input table schemas, with columns in source file order."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

Schema = Mapping[str, str]

TRIPS: Schema = {
    "trip_duration": "int",
    "start_time": "timestamp_ntz",
    "stop_time": "timestamp_ntz",
    "start_station_id": "bigint",
    "start_station_name": "string",
    "start_lat": "double",
    "start_lon": "double",
    "end_station_id": "bigint",
    "end_station_name": "string",
    "end_lat": "double",
    "end_lon": "double",
    "bike_id": "bigint",
    "user_type": "string",
    "birth_year": "int",
    "gender": "int",
}
ZONES: Schema = {
    "feature_no": "bigint",
    "zone_name": "string",
    "geometry_json": "string",
}
PLACES: Schema = {
    "place_id": "bigint",
    "place_name": "string",
    "global_id": "bigint",
    "is_chain": "string",
    "operating_company": "string",
    "place_type": "string",
    "adm_area": "string",
    "district": "string",
    "address": "string",
    "public_phone": "string",
    "seats_count": "int",
    "social_privileges": "string",
    "lon": "double",
    "lat": "double",
    "geo_data": "string",
}
MOVIES: Schema = {"movie_id": "bigint", "title": "string", "genres": "string"}
MOVIE_RATINGS: Schema = {
    "user_id": "bigint",
    "movie_id": "bigint",
    "rating": "double",
    "rated_epoch": "bigint",
}
PRODUCTS: Schema = {
    "product_id": "string",
    "title": "string",
    "feature": "string",
    "description": "string",
    "price": "string",
    "image_url": "string",
    "image_url_high_res": "string",
    "also_buy": "array<string>",
    "also_viewed": "array<string>",
    "sales_rank": "string",
    "brand": "string",
    "tech1": "string",
    "tech2": "string",
}
PRODUCT_RATINGS: Schema = {
    "product_id": "string",
    "reviewer_id": "string",
    "rating": "double",
    "rated_epoch": "bigint",
}
# A batch of raw text files, one row per line; ``line_id`` is the arrival order.
LINES: Schema = {
    "line_id": "bigint",
    "file_name": "string",
    "line_no": "int",
    "raw_line": "string",
}

# Maps product columns to field names in the crawled catalog, where they differ.
CATALOG_FIELDS = {
    "product_id": "asin",
    "image_url": "imageURL",
    "image_url_high_res": "imageURLHighRes",
    "sales_rank": "salesRank",
}
# Maps movie rating file headers to column names, where they differ.
RATING_FILE_COLUMNS = {
    "userId": "user_id",
    "movieId": "movie_id",
    "timestamp": "rated_epoch",
}
# Null marker used in trip files, in addition to empty fields.
TRIP_NULL_TEXT = "NULL"

TABLES: Mapping[str, Schema] = {
    "trips": TRIPS,
    "zones": ZONES,
    "places": PLACES,
    "movies": MOVIES,
    "movie_ratings": MOVIE_RATINGS,
    "products": PRODUCTS,
    "product_ratings": PRODUCT_RATINGS,
    "trip_lines": LINES,
    "place_lines": LINES,
    "rating_lines": LINES,
    "catalog_lines": LINES,
}

# Source types accepted for each declared type because they can be cast to it losslessly.
COMPATIBLE_TYPES = {
    "int": ("tinyint", "smallint"),
    "bigint": ("tinyint", "smallint", "int"),
    "double": ("tinyint", "smallint", "int", "float"),
    "timestamp_ntz": ("timestamp",),
}


class SchemaError(ValueError):
    """Raised when a required input column is missing or has an incompatible type."""


def to_ddl(schema: Schema) -> str:
    return ", ".join(f"{name} {type_name}" for name, type_name in schema.items())


def enforce_schema(df: DataFrame, table: str) -> DataFrame:
    """Select and cast columns to match the schema of ``table``, or raise :class:`SchemaError`."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{name} is {actual_types.get(name, 'missing')}, expected {expected_type}"
        for name, expected_type in TABLES[table].items()
        if actual_types.get(name)
        not in (expected_type, *COMPATIBLE_TYPES.get(expected_type, ()))
    ]
    if errors:
        raise SchemaError(f"{table}: " + "; ".join(errors))
    return df.selectExpr(
        *[
            f"CAST({name} AS {expected_type}) AS {name}"
            for name, expected_type in TABLES[table].items()
        ]
    )
