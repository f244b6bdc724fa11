import math

import pytest
from pyspark.sql import functions as F

from roamrank.functions import geo, numbers, text, times
from tests.support import at


def evaluate(spark, schema, rows, expression):
    return [
        value
        for (value,) in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


def test_distance_on_known_arcs_and_invalid_points(spark):
    cases = {
        (0.0, 0.0, 0.0, 1.0): 111.194927,
        (0.0, 179.5, 0.0, -179.5): 111.194927,
        (0.0, 0.0, 0.0, 180.0): 20015.086796,
        (12.0, 30.0, -12.0, -150.0): 20015.086796,
        (55.7, 37.6, 55.7, 37.6): 0.0,
        (None, 0.0, 0.0, 0.0): None,
        (90.1, 0.0, 0.0, 0.0): None,
        (0.0, 0.0, 0.0, math.nan): None,
    }
    schema = "a double, b double, c double, d double"
    actual = evaluate(spark, schema, list(cases), geo.distance_km(*"abcd"))
    assert actual == pytest.approx(list(cases.values()), abs=1e-6)


def test_time_of_day_bucket_boundaries(spark):
    cases = {
        "03-06 00:00": "night",
        "03-06 05:59:59.999": "night",
        "03-06 06:00": "morning",
        "03-06 11:59": "morning",
        "03-06 12:00": "afternoon",
        "03-06 17:59": "afternoon",
        "03-06 18:00": "evening",
        None: None,
    }
    rows = [(at(time),) for time in cases]
    assert evaluate(spark, "t timestamp_ntz", rows, times.time_of_day("t")) == list(
        cases.values()
    )


def test_calendar_buckets_ignore_the_session_time_zone(spark):
    dst_gap_rows = [(at("03-10 02:30"),)]
    hours = evaluate(
        spark, "t timestamp_ntz", dst_gap_rows, times.truncate_to_hour("t")
    )
    assert hours == [at("03-10 02:00")]
    year_boundary_rows = [(1704067199,), (1704067200,), (-1,)]
    assert evaluate(spark, "s bigint", year_boundary_rows, times.utc_year("s")) == [
        2023,
        2024,
        1969,
    ]


def test_cosine_similarity_of_dense_vectors(spark):
    rows = [
        ([3.0, 4.0], [4.0, 3.0]),
        ([2.0], [5.0]),
        ([1.0, 0.0, 0.0], [-1.0, 0.0, 0.0]),
        ([0.0, 0.0], [1.0, 1.0]),
        ([1.0], [1.0, 2.0]),
    ]
    actual = evaluate(
        spark,
        "a array<double>, b array<double>",
        rows,
        numbers.cosine_similarity("a", "b"),
    )
    assert actual == pytest.approx([0.96, 1.0, -1.0, None, None])


@pytest.mark.parametrize(
    "kind, good, bad",
    [
        (
            "int",
            {"+7": 7, "-2147483648": -(2**31)},
            ["2147483648", "4.0", " 1", "1\n", "12s", ""],
        ),
        ("bigint", {"2147483648": 2**31}, ["9223372036854775808", "1e3"]),
        (
            "double",
            {"1.": 1.0, "-.5": -0.5, "1E3": 1e3},
            ["NaN", "Infinity", "1e999", "1f", "1E"],
        ),
        (
            "timestamp_ntz",
            {"2024-03-10 02:30:00.6790": at("03-10 02:30:00.679")},
            [
                "2024-04-31 08:00:00",
                "2024-05-01",
                "2024-05-01T08:00:00",
                "2024-05-01 24:00:00",
            ],
        ),
    ],
)
def test_strict_cast_parses_valid_values_and_nulls_invalid_ones(spark, kind, good, bad):
    rows = [(value,) for value in (*good, *bad)]
    actual = evaluate(spark, "v string", rows, text.try_cast_strict(F.col("v"), kind))
    assert actual == [*good.values(), *[None] * len(bad)]
