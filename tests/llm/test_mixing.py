import random
from collections import Counter

import pytest

from roamrank.llm import mixing
from roamrank.llm.queries import cyclic_weights
from tests.llm.support import make_documents_df, add_conflicting_columns
from tests.support import assert_rows_equal

SOURCE_WEIGHTS = {"hot": 3, "small": 3, "plain": 1, None: 2, "unused": 0, "absent": 5}


@pytest.fixture
def rows():
    rng = random.Random(1)
    sources = (
        ["hot"] * 300
        + ["small"] * 10
        + ["plain", None] * 150
        + ["unused", "unlisted"] * 5
    )
    return [
        (doc_id, "w " * rng.randrange(1, 40), "en", source)
        for doc_id, source in enumerate(sources)
    ]


def compute_expected_targets(sizes, weights, budget):
    """Allocate the budget by weight, redistributing any excess over twice a source's size."""
    capped_targets = {}
    while True:
        uncapped_sources = [source for source in sizes if source not in capped_targets]
        budget_per_weight = (budget - sum(capped_targets.values())) / sum(
            weights.get(source, 0) for source in uncapped_sources
        )
        targets = {
            source: budget_per_weight * weights.get(source, 0)
            for source in uncapped_sources
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source in uncapped_sources
            if targets[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return targets | capped_targets
        capped_targets |= newly_capped


def test_every_mix_prefix_matches_target_proportions(spark, rows, any_size):
    plan = mixing.plan_mix(make_documents_df(spark, rows), SOURCE_WEIGHTS).collect()
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(text.split())
    budget = 1.5 * sizes.total()
    targets = compute_expected_targets(sizes, SOURCE_WEIGHTS, budget)
    assert {row.source: row.source_size for row in plan} == sizes
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    assert len(plan) == len(rows) and all(row.taken <= 2 * row["size"] for row in plan)

    sampled_sizes = Counter()
    for position, row in sorted(
        (position, row) for row in plan for position in row.positions
    ):
        assert position == sampled_sizes.total()
        sampled_sizes[row.source] += row["size"]
        budget_fraction = sampled_sizes.total() / budget
        assert all(
            abs(sampled_sizes[source] - budget_fraction * target) < 80
            for source, target in targets.items()
        )
    assert budget - 40 < sampled_sizes.total() <= budget


def test_mix_follows_plan_and_order_depends_only_on_seed(spark, rows):
    plan = mixing.plan_mix(
        make_documents_df(spark, rows[::-1], 1), SOURCE_WEIGHTS
    ).collect()
    planned_ids = [
        doc_id
        for _, doc_id in sorted(
            (position, row.doc_id) for row in plan for position in row.positions
        )
    ]
    docs = add_conflicting_columns(make_documents_df(spark, rows))
    mixed_df = mixing.mix_documents(docs, SOURCE_WEIGHTS)
    assert mixed_df.dtypes == docs.dtypes
    assert [row.doc_id for row in mixed_df.collect()] == planned_ids
    assert [
        row.doc_id
        for row in mixing.mix_documents(docs, SOURCE_WEIGHTS, seed=1).collect()
    ] != planned_ids


def test_plan_handles_edge_case_rows_when_budget_exceeds_source_caps(spark):
    rows = [(1, "a b", "en", "x")] * 2 + [(1, "a b", None, None), (2, None, "en", "Y")]
    docs = make_documents_df(spark, [*rows, (None, "w " * 100_000, "en", "é")])
    assert_rows_equal(
        cyclic_weights(docs), [("Y", 3.0), ("x", 1.0), ("é", 2.0), (None, 3.0)]
    )
    plan_df = mixing.plan_mix(docs, cyclic_weights(docs), budget_share=5)
    expected = [(1, 2, 8.0, 4), (1, 2, 8.0, 4), (1, 2, 4.0, 4), (2, 0, 0.0, 0)]
    expected.append((None, 100_000, 200_000.0, 200_000))
    assert_rows_equal(plan_df.select("doc_id", "size", "target", "taken"), expected)


def test_empty_input_returns_empty_mix(spark):
    assert (
        mixing.mix_documents(make_documents_df(spark, []), SOURCE_WEIGHTS).collect()
        == []
    )
