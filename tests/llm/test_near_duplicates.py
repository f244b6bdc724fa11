import itertools
import random
from fractions import Fraction

import numpy as np
import pytest

from roamrank.llm import near_duplicates, signature_trees
from roamrank.llm.ragged import RaggedArray
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    generate_text,
    get_shingles,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal


def linked(sets, threshold):
    return [
        (a, b)
        for a, b in itertools.combinations(range(len(sets)), 2)
        if sets[a] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]


def brute_force_similarity_classes(texts, threshold, shingle_size):
    shingle_sets = [get_shingles(text, shingle_size) for text in texts]
    component_ids, n_links = list(range(len(shingle_sets))), [0] * len(shingle_sets)
    for a, b in linked(shingle_sets, threshold):
        n_links[a], n_links[b] = n_links[a] + 1, n_links[b] + 1
        min_label, max_label = sorted((component_ids[a], component_ids[b]))
        component_ids = [
            min_label if label == max_label else label for label in component_ids
        ]
    return zip(range(len(shingle_sets)), map(len, shingle_sets), component_ids, n_links)


def make_ragged_array(rows):
    values = np.array([value for row in rows for value in row], np.int64)
    return RaggedArray.of(values, np.array(list(map(len, rows))))


@pytest.mark.parametrize("n_sets", [1, 7, 9, 200])
def test_signature_tree_pairs_match_brute_force(n_sets):
    rng = random.Random(n_sets)
    threshold = Fraction(3, 4)
    topics = range(40), range(50, 90), range(100, 140)
    sets = [set(rng.sample(topics[n % 3], 28 + n % 11)) for n in range(n_sets)]
    exclusion_keys = [rng.sample(range(70), rng.randrange(4)) for _ in sets]
    eligible_pairs = [
        (a, b)
        for a, b in linked(sets, threshold)
        if not {*exclusion_keys[a]} & {*exclusion_keys[b]}
    ]
    for is_left in (None, np.arange(n_sets) % 10 == 0):
        pairs = signature_trees.find_similar_pairs(
            make_ragged_array(sets),
            make_ragged_array(exclusion_keys),
            threshold,
            is_left,
        )
        expected = [
            (a, b)
            for a, b in eligible_pairs
            if is_left is None or is_left[a] != is_left[b]
        ]
        assert sorted(zip(pairs.min(axis=0), pairs.max(axis=0))) == expected


def test_sets_sharing_only_one_passage_are_pruned_at_top_level(monkeypatch):
    comparison_counts = []
    original_filter = signature_trees._promising

    def filter_spy(left, right, pairs, threshold):
        comparison_counts.append(pairs.shape[1])
        return original_filter(left, right, pairs, threshold)

    monkeypatch.setattr(signature_trees, "_promising", filter_spy)
    sets = make_ragged_array(
        [[*range(60), *range(100 * n, 100 * n + 30)] for n in range(1, 500)]
    )
    assert (
        signature_trees.find_similar_pairs(
            sets, make_ragged_array([[]] * 499), Fraction(3, 4)
        ).size
        == 0
    )
    assert sum(comparison_counts) <= signature_trees.FANOUT**2


@pytest.mark.parametrize(
    "threshold, size, per_slice, count_links",
    [(0.75, 5, 500_000, True), (0.5, 3, 9_000, True), (0.75, 5, 1_500, False)],
)
def test_similarity_classes_match_brute_force(
    spark, monkeypatch, threshold, size, per_slice, count_links
):
    monkeypatch.setattr(near_duplicates, "SLICE_SHINGLES", per_slice)
    rng = random.Random(size)
    frequent_text = generate_text(rng, 120)
    passage = generate_text(rng, 60)
    long_text = generate_text(rng, 20_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        apply_random_edits(rng, long_text, 200),
        *[frequent_text] * 20,
    ]
    texts += [
        apply_random_edits(rng, frequent_text, rng.randrange(1, 14)) for _ in range(100)
    ]
    texts += [f"{passage} {generate_text(rng, n)}" for n in range(40)]
    texts.append(frequent_text[::-1])
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    rng.shuffle(texts)
    docs = make_documents_df(spark, enumerate(texts))
    actual_df = near_duplicates.similarity_classes(docs, threshold, size, count_links)
    assert_rows_equal(
        actual_df,
        [
            row[: 3 + count_links]
            for row in brute_force_similarity_classes(texts, threshold, size)
        ],
    )


def test_deduplication_uses_inclusive_threshold_and_keeps_one_row_per_class(spark):
    rows = [
        (5, "a b c d e f g h"),
        (7, "A b c d e f g"),
        (9, "a b c d e f"),
        (None, "a b c d e f"),
    ]
    rows += [
        (1, "twice"),
        (1, "twice"),
        (1, "other text"),
        (2, None),
        (3, None),
        (None, "no id"),
    ]
    docs = add_conflicting_columns(make_documents_df(spark, rows))
    deduplicated_df = near_duplicates.drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"), [rows[0], rows[2], *rows[5:]]
    )


def test_empty_input_returns_no_similarity_classes(spark):
    assert (
        near_duplicates.similarity_classes(make_documents_df(spark, [])).collect() == []
    )


def test_finds_all_pairs_at_threshold_with_one_block_per_shingle(spark):
    """Each word shared by a pair of texts also appears separately in other documents."""
    rng, texts = random.Random(7), []
    for pair in range(12):
        shared_words = [f"c{pair}-{n}" for n in range(300)]
        n_left = rng.choice([0, 1, 30, 50])
        for side, n_unique in enumerate((n_left, 100 - n_left + pair % 2)):
            texts.append(
                " ".join(
                    shared_words + [f"own{pair}-{side}-{n}" for n in range(n_unique)]
                )
            )
        texts += [f"{word} {word}-{copy}" for word in shared_words for copy in range(3)]
    actual_df = near_duplicates.similarity_classes(
        make_documents_df(spark, enumerate(texts)), shingle_words=1
    )
    component_ids = range(0, len(texts), 2 * 902)
    expected = [
        (component_id + side, component_id)
        for component_id in component_ids
        for side in (0, 1)
    ]
    assert_rows_equal(
        actual_df.where("n_links > 0").select("doc_id", "component_id"), expected
    )
