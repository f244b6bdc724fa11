"""Per-file schema inference for a batch of CSV files.

Spark's reader infers a single schema across all files, which hides which file introduced a column
type change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamrank.functions.text import DECIMAL_PATTERN, try_cast_strict, null_if_empty
from roamrank.sources.lines import split_csv_fields, drop_empty_lines

# From narrowest to widest: each type can hold every value of the ones before it.
TYPES = ("int", "bigint", "double", "string")


def infer_file_schemas(lines_df: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all non-empty values, per file and header column."""
    fields_df = drop_empty_lines(lines_df).select(
        "file_name",
        (F.col("line_no") == 1).alias("in_header"),
        F.posexplode(split_csv_fields("raw_line")).alias("index", "text"),
    )
    text = F.col("text")
    type_index = (
        F.when(F.col("in_header") | (text == ""), None)
        .when(try_cast_strict(text, "int").isNotNull(), TYPES.index("int"))
        .when(try_cast_strict(text, "bigint").isNotNull(), TYPES.index("bigint"))
        .when(text.rlike(DECIMAL_PATTERN), TYPES.index("double"))
        .otherwise(TYPES.index("string"))
    )
    column_stats_df = fields_df.groupBy("file_name", "index").agg(
        F.max(type_index).alias("width"), F.count(type_index).alias("n_values")
    )
    return (
        fields_df.where("in_header")
        .join(column_stats_df, ["file_name", "index"], "left")
        .select(
            "file_name",
            (F.col("index") + 1).alias("column_no"),
            text.alias("column_name"),
            F.coalesce(F.get(F.lit(list(TYPES)), "width"), F.lit("string")).alias(
                "inferred_type"
            ),
            F.coalesce("n_values", F.lit(0)).alias("n_values"),
        )
    )


def read_inferred(lines_df: DataFrame, file_name: str) -> DataFrame:
    """Parse the rows of one file using its header names and inferred types."""
    file_lines_df = lines_df.where(F.col("file_name") == file_name)
    columns = infer_file_schemas(file_lines_df).orderBy("column_no").collect()
    if not columns:
        raise ValueError(f"{file_name} has no header line")
    records_df = file_lines_df.where(
        (F.col("line_no") != 1) & (F.col("raw_line") != "")
    )
    return records_df.select(split_csv_fields("raw_line").alias("fields")).select(
        *[
            null_if_empty(F.get("fields", index))
            .cast(column.inferred_type)
            .alias(column.column_name)
            for index, column in enumerate(columns)
        ]
    )
