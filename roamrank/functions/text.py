"""Strict casting of string columns.

A plain cast would also accept surrounding whitespace, ``NaN``, ``1.5f`` or a date without a time,
so every conversion also validates the format with a regex.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"\A[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]+)?\z"
TIMESTAMP_NTZ_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
)

TYPE_PATTERNS = {
    "int": INTEGER_PATTERN,
    "bigint": INTEGER_PATTERN,
    "double": DECIMAL_PATTERN,
    "timestamp_ntz": TIMESTAMP_NTZ_PATTERN,
}


def try_cast_strict(text: Column, type_name: str) -> Column:
    """Cast ``text`` to ``type_name``, returning null if it is malformed or overflows the type."""
    if type_name == "string":
        return text
    value = text.try_cast(type_name)
    is_valid = text.rlike(TYPE_PATTERNS[type_name])
    if type_name == "double":
        is_valid &= F.abs(value) < float("inf")
    return F.when(is_valid, value)


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings in ``text`` with null."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text != "", text)
