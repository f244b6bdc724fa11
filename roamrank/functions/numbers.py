"""Dense vector operations, error metrics and fixed-point rounding for comparisons."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_fixed_point(value: Column | str) -> Column:
    """Round a non-negative value to six decimal places and return it as integer millionths.

    Used as a sort key in rankings so that floating-point noise never breaks a tie.
    """
    value = F.col(value) if isinstance(value, str) else value
    return F.floor(value * 1e6 + 0.5)


def dot(a: Column | str, b: Column | str) -> Column:
    """Return the dot product of two arrays, or null if lengths differ or an element is null."""
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def norm(a: Column | str) -> Column:
    return F.sqrt(dot(a, a))


def cosine_similarity(a: Column | str, b: Column | str) -> Column:
    """Return the cosine similarity of equal-length arrays, or null if either is a zero vector."""
    return F.try_divide(dot(a, b), norm(a) * norm(b))


def euclidean_distance(a: Column | str, b: Column | str) -> Column:
    return norm(F.zip_with(a, b, lambda x, y: x - y))


def rmse(prediction: Column | str, actual: str = "rating") -> Column:
    """Return an aggregate for the root mean squared error, ignoring null predictions."""
    prediction = F.col(prediction) if isinstance(prediction, str) else prediction
    return F.sqrt(F.avg(F.pow(prediction - F.col(actual), 2)))
