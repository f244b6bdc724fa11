"""Test the skew-safe operations against their standard equivalents."""

import itertools
import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from roamrank.scaling import joins, ordered, ranking
from roamrank.scaling.components import connected_components
from roamrank.scaling.fixed_point import solve_fixed_point
from roamrank.storage.scratch import materialize
from tests.support import assert_rows_equal, settings


@pytest.fixture
def rows():
    """Return rows with null keys and a hot key that covers about half of them, many duplicated."""
    rng = random.Random(1)
    random_rows = [
        (rng.choice([0, 0, 0, 1, 2, 3, None]), rng.randrange(200)) for _ in range(300)
    ]
    return random_rows + [(0, 7)] * 100 + [(9, 1)]


@pytest.fixture
def skewed(spark, rows):
    return spark.createDataFrame(rows, "key int, value int")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, as_if_large, skewed, how):
    lookup_rows = [(0, "a"), (0, "b"), (1, "c"), (None, "d"), (8, "e")]
    lookup_df = spark.createDataFrame(lookup_rows, "key int, name string")
    assert_rows_equal(
        joins.lookup_join(skewed, lookup_df, ["key"], how),
        skewed.join(lookup_df, "key", how),
    )


@pytest.mark.parametrize(
    "n_rows, value",
    [(20_000_000, "repeat('t', 100)"), (2_000, "array(struct(repeat('t', 90000)))")],
)
def test_small_files_with_large_uncompressed_size_are_not_broadcast(
    spark, n_rows, value
):
    lookup_df = materialize(
        spark.range(n_rows).selectExpr("id div 1000 AS key", f"{value} AS title")
    )
    assert joins.is_estimated_broadcastable(lookup_df) and not joins.is_broadcastable(
        lookup_df
    )
    assert joins.is_broadcastable(lookup_df.limit(10))
    joined_df = joins.lookup_join(
        spark.range(9).toDF("key"), lookup_df, ["key"], "left"
    )
    assert "Broadcast" not in joined_df._jdf.queryExecution().sparkPlan().toString()


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    rows = spark.range(500_000).selectExpr(
        "nullif(id, 0) AS key", "string(id % 7) AS part"
    )
    filtered_df = joins.apply_bloom_filter(
        rows, rows.where("key IS NULL OR key < 50000")
    )
    assert filtered_df.where("key IS NULL OR key < 50000").count() == 50_000
    assert filtered_df.count() < 50_050


@pytest.mark.parametrize("per", [[], ["key"]])
def test_running_totals_match_window_sum(as_if_large, skewed, per):
    window = Window.partitionBy(*per).orderBy("value", "key")
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    assert_rows_equal(
        ordered.with_running_totals(skewed, {"total": "value"}, ["value", "key"], per),
        skewed.withColumn("total", F.sum("value").over(cumulative_window)),
    )


def test_tiled_join_matches_standard_join(as_if_large, skewed):
    right_df = skewed.where("value < 60").toDF("key", "other")
    assert_rows_equal(
        joins.tiled_join(skewed, right_df, ["key"]), skewed.join(right_df, "key")
    )


def test_salting_splits_only_hot_keys(spark):
    facts_df = spark.range(900_000).selectExpr("if(id % 3 = 0, -1, id) AS key", "id")
    salter = joins.KeySalter.of(facts_df, ["key"], 20_000, "salt")
    assert [row.key for row in salter.hot.collect()] == [-1]
    max_group_size = (
        salter.deal(facts_df)
        .groupBy(*salter.keys)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_group_size < 25_000


@pytest.mark.parametrize("built_in_limit", ["1000", "2"])
def test_top_k_matches_row_number_filter(spark, skewed, built_in_limit):
    rank = F.row_number().over(Window.partitionBy("key").orderBy("value"))
    with settings(spark, {ranking.GROUP_LIMIT_CONFIG_KEY: built_in_limit}):
        actual = ranking.top_k(skewed, ["value"], 5, per=["key"])
        assert_rows_equal(
            actual, skewed.withColumn("rank_no", rank).where("rank_no <= 5")
        )


@pytest.mark.parametrize("per", [[], ["key"]])
def test_positions_match_zero_based_row_numbers(as_if_large, skewed, per):
    order_by = [F.desc("value"), "key"]
    row_index = F.row_number().over(Window.partitionBy(*per).orderBy(*order_by)) - 1
    assert_rows_equal(
        ordered.with_position(skewed, order_by, per),
        skewed.withColumn("position", row_index),
    )


def test_exact_median_per_group(any_size, skewed, rows):
    expected = [
        (
            key,
            float(
                statistics.median(value for row_key, value in rows if row_key == key)
            ),
        )
        for key in {key for key, _ in rows}
    ]
    counts_df = skewed.groupBy("key", "value").count()
    assert_rows_equal(
        ordered.compute_exact_median(counts_df, "value", ["key"]), expected
    )


@pytest.mark.parametrize(
    "values", [[1, 2, 3, 10], [1, 1, 9, 9], [5], [1, 2, 2, 2, 50, None]]
)
def test_exact_median_at_partition_boundary(spark, as_if_large, values):
    counts_df = spark.createDataFrame(
        list(Counter(values).items()), "value int, count bigint"
    )
    expected = statistics.median(value for value in values if value is not None)
    assert ordered.compute_exact_median(counts_df, "value").first().median == expected


def test_running_extremes_across_partitions(spark, as_if_large):
    rng = random.Random(2)
    events = [
        (min(t % 5, 2), t, rng.randrange(4), rng.randrange(4)) for t in range(200)
    ]
    expected = []
    for key in range(3):
        gains, losses = zip(*[event[2:] for event in events if event[0] == key])
        balances = [
            0,
            *itertools.accumulate(gain - loss for gain, loss in zip(gains, losses)),
        ]
        expected.append((key, sum(gains), sum(losses), min(balances), max(balances)))
    events_df = spark.createDataFrame(events, "key int, t int, gain int, loss int")
    assert_rows_equal(
        ordered.compute_running_extremes(events_df, ["key"], "t", "gain", "loss"),
        expected,
    )


@pytest.mark.parametrize("gap", [0, 2])
def test_previous_row_matches_lag_across_partitions(as_if_large, skewed, gap):
    distinct_df = skewed.distinct()
    predicate = F.expr(f"value - previous.value > {gap}")
    previous_row = F.lag(F.struct("*")).over(Window.partitionBy("key").orderBy("value"))
    assert_rows_equal(
        ordered.with_previous_row(distinct_df, ["key"], ["value"], predicate),
        distinct_df.withColumn("previous", previous_row).where(predicate),
    )


def test_explode_sequence_emits_each_number_once(spark, as_if_large):
    actual = ordered.explode_sequence(spark.range(11), F.col("id"), "n")
    assert_rows_equal(
        actual, [(last, n) for last in range(11) for n in range(1, last + 1)]
    )


def test_connected_components_handle_long_chain_star_and_degenerate_edges(
    spark, any_size
):
    chain = [f"c{n}" for n in random.Random(3).sample(range(40), 40)]
    leaves = [f"s{n}" for n in range(40)]
    edges = [*itertools.pairwise(chain), *[("я", leaf) for leaf in leaves]]
    edges += [("x", "y"), ("y", "x"), ("z", "z"), ("x", None)]
    expected = [
        (node, min(component))
        for component in (chain, ["я", *leaves], "xy")
        for node in component
    ]
    assert_rows_equal(
        connected_components(spark.createDataFrame(edges, "a string, b string")),
        expected,
    )


def test_solve_fixed_point_raises_when_not_converged(spark):
    initial_df = spark.range(3).withColumn("value", F.lit(0.0))
    with pytest.raises(RuntimeError, match="after 3 steps"):
        solve_fixed_point(
            initial_df,
            lambda df: df.selectExpr("id", "value + 1 AS value"),
            1e-9,
            max_steps=3,
        )


def test_bloom_anti_join_does_not_drop_false_positives(spark, any_size):
    actual = joins.bloom_anti_join(spark.range(300), spark.range(0, 300, 10))
    assert_rows_equal(actual, [(n,) for n in range(300) if n % 10])


def test_running_totals_limit_partition_size(spark, monkeypatch):
    monkeypatch.setattr(ordered, "MAX_ROWS_PER_PIECE", 500)
    actual = ordered.with_running_totals(spark.range(10_000), {"total": "id"}, ["id"])
    partitions = actual.rdd.glom().collect()
    assert max(map(len, partitions)) < 800
    assert_rows_equal(
        sum(partitions, []), [(n, n * (n + 1) // 2) for n in range(10_000)]
    )


def test_running_totals_split_only_skewed_buckets_and_distribute_tied_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(ordered, "MAX_ROWS_PER_PIECE", 500)
    # Half of the rows are exact duplicates with a null key.
    rows = spark.range(6_000).selectExpr(
        "if(id < 3000, NULL, id % 300) AS key",
        "if(id < 3000, 1, nullif(id % 7, 0)) AS value",
    )
    buckets = ordered.HashBuckets.of(rows, ["key"], 24)
    assert len(buckets.crowded) == 1
    actual = ordered.with_running_totals(
        rows, {"total": "value"}, ["value"], ["key"], buckets
    )
    partitions = actual.rdd.glom().collect()
    assert max(map(len, partitions)) < 800
    cumulative_window = (
        Window.partitionBy("key")
        .orderBy("value")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    assert_rows_equal(
        sum(partitions, []),
        rows.withColumn("total", F.sum("value").over(cumulative_window)),
    )
