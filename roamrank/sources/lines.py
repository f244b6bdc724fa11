"""Line-based ingestion and permissive parsing of text files.

Loads use numbered lines rather than reading the files directly, so that a later record can
supersede an earlier one and a rejected record can be traced to its file and line number. The
parsers preserve the input columns, add the schema columns, and flag bad lines as ``malformed``
instead of failing.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from roamrank.functions.text import try_cast_strict
from roamrank.scaling.joins import is_estimated_broadcastable, repartition_for_fanout
from roamrank.sources import schemas
from roamrank.sources.readers import CSV_DIALECT
from roamrank.sources.schemas import Schema
from roamrank.storage.scratch import materialize, allocate_scratch_folder

# Possessive quantifiers keep matching linear on long or truncated lines.
QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'
VALID_FIELD_PATTERN = rf'(?:{QUOTED_FIELD_PATTERN}|[^",]*+)'
VALID_RECORD_PATTERN = rf"\A{VALID_FIELD_PATTERN}(?:,{VALID_FIELD_PATTERN})*+\z"

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as numbered lines, treating file name order as arrival order."""
    raw_df = materialize(
        spark.read.text(path).select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("serial"),
            F.col("value").alias("raw_line"),
        )
    )
    # Row IDs are consecutive within a file block, so only one summary row per block is sorted.
    block_keys = ["file_name", "block"]

    def compute_offset(window: WindowSpec) -> Column:
        return F.sum("n_lines").over(window) - F.col("last_serial")

    offsets_df = (
        raw_df.groupBy(*block_keys)
        .agg(F.count("*").alias("n_lines"), F.max("serial").alias("last_serial"))
        .withColumn(
            "in_file", compute_offset(Window.partitionBy("file_name").orderBy("block"))
        )
        .withColumn("overall", compute_offset(Window.orderBy(*block_keys)))
    )
    return raw_df.join(materialize(offsets_df), block_keys).selectExpr(
        "serial + overall AS line_id",
        "file_name",
        "int(serial + in_file) AS line_no",
        "raw_line",
    )


def drop_empty_lines(lines_df: DataFrame) -> DataFrame:
    """Drop empty lines. Small inputs are repartitioned across all cores because parsing is slow."""
    records_df = lines_df.where(F.col("raw_line") != "")
    return (
        repartition_for_fanout(records_df, "line_id")
        if is_estimated_broadcastable(lines_df)
        else records_df
    )


def split_csv_fields(line: Column | str) -> Column:
    """Split a CSV record with any number of fields into unquoted, otherwise unchanged values."""
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), line),
        F.lit(rf",({QUOTED_FIELD_PATTERN}(?=,|\z)|[^,]*+)"),
        1,
    )

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.rlike(rf"\A{QUOTED_FIELD_PATTERN}\z"), unescaped).otherwise(
            field
        )

    return F.transform(fields, unquote)


def parse_csv_lines(
    lines_df: DataFrame, schema: Schema, header: bool, null_text: str = ""
) -> DataFrame:
    """Parse each non-empty line as CSV, mapping fields to ``schema`` by position.

    Empty fields and ``null_text`` become null. A line is malformed if it has invalid quoting, the
    wrong number of fields, or a field that cannot be cast; parseable fields are still kept.
    """
    records_df = drop_empty_lines(lines_df)
    if header:
        records_df = records_df.where(F.col("line_no") != 1)
    string_ddl = schemas.to_ddl(dict.fromkeys([*schema, "_wrong_width"], "string"))
    options = {**CSV_DIALECT, "nullValue": null_text, "emptyValue": null_text}
    options["columnNameOfCorruptRecord"] = "_wrong_width"
    error_conditions = [
        F.col("_text._wrong_width").isNotNull(),
        ~F.col("raw_line").rlike(VALID_RECORD_PATTERN),
    ]
    error_conditions += [
        F.col(f"_text.{name}").isNotNull() & F.col(name).isNull()
        for name, dtype in schema.items()
        if dtype != "string"
    ]
    return (
        _with_non_inlined_column(
            records_df, "_text", F.from_csv("raw_line", string_ddl, options)
        )
        .withColumns(
            {
                name: try_cast_strict(F.col(f"_text.{name}"), dtype)
                for name, dtype in schema.items()
            }
        )
        .select(
            *lines_df.columns,
            *schema,
            reduce(operator.or_, error_conditions).alias("malformed"),
        )
    )


def _with_non_inlined_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column via a generator so Spark cannot inline it into downstream filters."""
    return df.withColumn(name, F.explode(F.array(value)))


def parse_json_lines(
    lines_df: DataFrame, schema: Schema, field_mapping: Mapping[str, str] | None = None
) -> DataFrame:
    """Parse each non-empty line as JSON, mapping top-level fields to ``schema`` by name.

    ``is_object`` indicates whether the line is one complete JSON object; if not, all fields are
    null. A type mismatch also marks the line as malformed, but nulls only the affected field.

    A number, array or object in a string column keeps its original text. Only Spark's file reader
    does that (``from_json`` would turn a price of 1.50 into 1.5), so the lines are staged as
    files, each wrapped in a JSON envelope that also carries its line numbers.
    """
    source_schema = {
        (field_mapping or {}).get(name, name): dtype for name, dtype in schema.items()
    }
    record = F.when(
        _is_json_object("raw_line"), F.expr(r"replace(raw_line, '\n', ' ')")
    )
    envelope = F.format_string(
        '{"line":%s,"record":%s}',
        F.to_json(F.struct("*")),
        F.coalesce(record, F.lit("null")),
    )
    spark = lines_df.sparkSession
    staging_dir = allocate_scratch_folder(spark, "json-lines")
    drop_empty_lines(lines_df).select(envelope).write.text(staging_dir)
    envelope_ddl = f"line {lines_df.schema.simpleString()}, record struct<{schemas.to_ddl(source_schema)}>, misfit string"
    reader = spark.read.schema(envelope_ddl).options(
        columnNameOfCorruptRecord="misfit", lineSep="\n", **STRICT_JSON_OPTIONS
    )
    return _with_non_inlined_column(
        reader.json(staging_dir), "row", F.struct("*")
    ).select(
        "row.line.*",
        *[
            F.col("row.record")[field].alias(name)
            for field, name in zip(source_schema, schema)
        ],
        F.col("row.record").isNotNull().alias("is_object"),
        (F.col("row.record").isNull() | F.col("row.misfit").isNotNull()).alias(
            "malformed"
        ),
    )


def _is_json_object(line: str) -> Column:
    """Check whether a line is exactly one JSON object.

    The line must parse as a single value both inside an object and inside an array. Neither check
    is sufficient alone: a line could continue with more fields, or close the array itself.
    """
    probe = F.concat(F.lit('{"skipped":'), line, F.lit(',"reached":true}'))
    sentinel_parsed = F.from_json(probe, "reached boolean", STRICT_JSON_OPTIONS)[
        "reached"
    ]
    is_single_value = F.json_array_length(F.concat(F.lit("["), line, F.lit("]"))) == 1
    return (
        F.col(line).rlike(r"(?s)\A\s*\{.*\}\s*\z") & sentinel_parsed & is_single_value
    )


def is_json_string(line: str, field: str) -> Column:
    """Check whether a top-level JSON field is a string, as opposed to a number or an array."""
    value = F.from_json(line, f"{field} variant")[field]
    return F.schema_of_variant(value).eqNullSafe("STRING")


def parse_trip_lines(lines_df: DataFrame) -> DataFrame:
    """Parse trip files: CSV with a header and timezone-naive local timestamps."""
    return parse_csv_lines(
        lines_df, schemas.TRIPS, header=True, null_text=schemas.TRIP_NULL_TEXT
    )


def parse_place_lines(lines_df: DataFrame) -> DataFrame:
    """Parse places registry files: CSV without a header."""
    return parse_csv_lines(lines_df, schemas.PLACES, header=False)


def parse_rating_lines(lines_df: DataFrame) -> DataFrame:
    """Parse movie rating files: CSV with a header.

    A timestamp that overflows 32 bits is assumed not to be in epoch seconds and is malformed.
    """
    parsed_df = parse_csv_lines(
        lines_df, {**schemas.MOVIE_RATINGS, "rated_epoch": "int"}, header=True
    )
    return parsed_df.withColumn("rated_epoch", F.col("rated_epoch").cast("bigint"))


def parse_catalog_lines(lines_df: DataFrame) -> DataFrame:
    """Parse the crawled product catalog: one JSON object per line."""
    return parse_json_lines(lines_df, schemas.PRODUCTS, schemas.CATALOG_FIELDS)
