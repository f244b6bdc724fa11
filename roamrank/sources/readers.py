"""Readers for input tables in Parquet, CSV, JSON Lines and GeoJSON."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from roamrank.sources import geojson, schemas
from roamrank.sources.schemas import Schema

# Embedded quotes are escaped by doubling. Spark's default escape character is a backslash.
CSV_DIALECT = {"quote": '"', "escape": '"', "encoding": "UTF-8"}
# Per-table overrides of the default CSV options, which assume a header.
CSV_OPTIONS_BY_TABLE = {
    "places": {"header": False},
    "product_ratings": {"header": False},
    "trips": {"nullValue": schemas.TRIP_NULL_TEXT},
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: Schema | None = None,
    header: bool = True,
    **options,
) -> DataFrame:
    """Read CSV files, mapping fields to ``schema`` by position. Unparseable values become null.

    Without a schema, column names come from the header and types are inferred.
    """
    reader = spark.read.options(header=header, **CSV_DIALECT, **options)
    if schema is None:
        return reader.csv(path, inferSchema=True)
    return reader.schema(schemas.to_ddl(schema)).csv(path)


def read_json_lines(
    spark: SparkSession,
    path: str,
    schema: Schema,
    field_mapping: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read JSON Lines files, mapping fields to ``schema`` by name. Undeclared fields are ignored.

    ``field_mapping`` maps column names to JSON field names where they differ.
    """
    source_schema = {
        (field_mapping or {}).get(name, name): dtype for name, dtype in schema.items()
    }
    return spark.read.schema(schemas.to_ddl(source_schema)).json(path).toDF(*schema)


def parse_input_location(location: str) -> tuple[str, str]:
    """Parse an input location into its format and path.

    The format comes from a prefix, as in ``csv::/landing/trips``, or else from the file extension.
    It defaults to Parquet.
    """
    prefix_match = re.fullmatch(r"(parquet|csv|json|geojson)::(.+)", location)
    if prefix_match:
        return prefix_match.group(1), prefix_match.group(2)
    extension_match = re.search(
        r"\.(csv|json|geojson)l?(\.gz|\.bz2)?/?$", location.lower()
    )
    return (extension_match.group(1) if extension_match else "parquet"), location


def read_input(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Read an input table from a file, folder or glob and enforce its schema."""
    file_format, path = parse_input_location(location)
    schema = schemas.TABLES[table]
    if file_format == "parquet":
        df = spark.read.parquet(path)
    elif file_format == "csv":
        df = read_csv(spark, path, schema, **CSV_OPTIONS_BY_TABLE.get(table, {}))
    elif table == "zones":
        df = geojson.read_feature_collection(spark, path)
    else:
        field_mapping = schemas.CATALOG_FIELDS if table == "products" else None
        df = read_json_lines(spark, path, schema, field_mapping)
    return schemas.enforce_schema(df, table)


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet`` and enforce its schema."""
    return read_input(spark, table_path(data_dir, table), table)


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, table) for table in tables]
