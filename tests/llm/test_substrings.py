import random

import numpy as np
import pytest

from roamrank.llm import substrings
from roamrank.llm.fm_index import BitVector, FMIndex, WaveletTree
from roamrank.llm.ragged import RaggedArray
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    generate_text,
    windows,
    add_conflicting_columns,
    words_of,
)


def brute_force_remaining_words(texts, window_size):
    """Return the words remaining in each text after removing previously seen windows."""
    seen_windows, remaining_words = set(), []
    for words in map(words_of, texts):
        removed_positions = set()
        for start, window in enumerate(windows(words, window_size)):
            if window in seen_windows:
                removed_positions.update(range(start, start + window_size))
            seen_windows.add(window)
        remaining_words.append(
            [
                word
                for position, word in enumerate(words)
                if position not in removed_positions
            ]
        )
    return remaining_words


def assert_repeated_passages_removed(spark, texts, window_size):
    rows = random.Random(0).sample(list(enumerate(texts, start=-3)), len(texts))
    actual = sorted(
        substrings.remove_repeated_spans(
            make_documents_df(spark, rows), window_size
        ).collect()
    )
    expected = brute_force_remaining_words(texts, window_size)
    assert [words_of(row.text) for row in actual] == expected
    assert [row.n_words for row in actual] == [len(words_of(text)) for text in texts]
    assert [row.n_words - row.n_removed for row in actual] == list(map(len, expected))
    assert all(row.text == row.row.text for row in actual if not row.n_removed)


def make_ragged_array(rows):
    return RaggedArray.of(
        np.array(sum(rows, []), np.uint64), np.array(list(map(len, rows)))
    )


def test_bit_vector_ranks_and_locates_set_bits():
    bits = np.random.default_rng(0).random(1_000) < 0.02
    bits[[0, -1]] = True
    vector = BitVector(bits)
    positions = np.arange(1_000)
    set_positions = np.flatnonzero(bits)
    assert (vector.rank(positions) == np.cumsum(bits) - bits).all()
    assert (
        vector.previous_one(positions)
        == set_positions[np.searchsorted(set_positions, positions, "right") - 1]
    ).all()
    assert (
        vector.next_one(positions)
        == set_positions[np.searchsorted(set_positions, positions)]
    ).all()


def test_wavelet_tree_ranks_every_symbol_at_every_position():
    symbols = np.random.default_rng(1).permutation(
        np.repeat(np.arange(40), 80 // np.arange(1, 41))
    )
    positions = np.repeat(np.arange(len(symbols) + 1)[:, None], 40, axis=1)
    expected = [
        [(symbols < s).sum() + (symbols[:n] == s).sum() for s in range(40)]
        for n in positions[:, 0]
    ]
    assert (
        WaveletTree(symbols).sorted_rank(np.arange(40), positions).tolist() == expected
    )


@pytest.mark.parametrize(
    "depth, alphabet", [(1, 5), (4, 3), (9, 2), (20, 1), (20, 2), (3, 200)]
)
def test_matching_statistics_match_brute_force(depth, alphabet):
    rng = random.Random(depth)
    indexed_rows = [
        rng.choices(range(alphabet), k=length) for length in (0, 1, 30, 400, 250)
    ]
    query_rows = [
        rng.choices(range(alphabet + 1), k=n) for n in (0, 5, 97, 300)
    ] + indexed_rows
    first_occurrence = {}
    for offset, row in zip(make_ragged_array(indexed_rows).starts, indexed_rows):
        for start in range(len(row)):
            for end in range(start + 1, start + depth + 1):
                first_occurrence.setdefault(tuple(row[start:end]), offset + start)
    expected = []
    for row in query_rows:
        for start in range(len(row)):
            match = tuple(row[start : start + depth])
            while match and match not in first_occurrence:
                match = match[:-1]
            expected.append(
                (len(match), first_occurrence[match] if len(match) == depth else -1)
            )
    actual = FMIndex(make_ragged_array(indexed_rows), depth).matching_statistics(
        make_ragged_array(query_rows)
    )
    assert list(zip(*actual)) == expected


def test_span_removal_matches_brute_force_on_duplicates_and_edge_cases(spark):
    rng = random.Random(1)
    passage = generate_text(rng, 60)
    long_text = generate_text(rng, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        apply_random_edits(rng, long_text, 900),
        f"{passage}\n{passage}",
        "a b c " * 900,
    ]
    texts += [
        f"{generate_text(rng, n)} {passage} {generate_text(rng, n)}" for n in range(30)
    ]
    texts += [" ".join(passage.split()[:n]) for n in (19, 20, 21)] + [
        passage.upper(),
        *EDGE_CASE_TEXTS,
    ]
    texts += [
        (generate_text(rng, period) + " ") * (25 // period + 2)
        for period in range(1, 25)
    ]
    assert_repeated_passages_removed(spark, texts, 20)


@pytest.mark.parametrize("size, vocabulary", [(1, 300), (6, 3), (20, 2)])
def test_frequent_passages_are_deduplicated_over_multiple_passes(
    spark, monkeypatch, size, vocabulary
):
    monkeypatch.setattr(substrings, "COPIES_PER_SHARD", 4)
    monkeypatch.setattr(substrings, "SHARD_WORDS", 1_500)
    rng = random.Random(size)
    text = generate_text(rng, 70, vocabulary)
    texts = [apply_random_edits(rng, text, n % 3) for n in range(90)]
    assert_repeated_passages_removed(
        spark, texts + [generate_text(rng, 80, vocabulary) for _ in range(30)], size
    )


def test_preserves_whitespace_and_schema_and_drops_emptied_documents(spark):
    rows = [
        (None, "x a b c"),
        *[(1, " a b c\nd")] * 2,
        (2, "e\n\na b c f"),
        (3, "a b c"),
    ]
    docs = add_conflicting_columns(make_documents_df(spark, [*rows, (4, None)]))
    deduplicated_df = substrings.drop_repeated_passages(docs, 3)
    assert deduplicated_df.dtypes == docs.dtypes
    assert (
        deduplicated_df._jdf.queryExecution()
        .sparkPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
    actual = [row[:2] for row in deduplicated_df.orderBy("doc_id").collect()]
    assert actual == [(None, "x "), *rows[1:3], (2, "e\n\nf"), (4, None)]


def test_keeps_one_copy_of_passage_when_texts_share_doc_id(spark):
    deduplicated_df = substrings.remove_repeated_spans(
        make_documents_df(spark, [(1, "a b c x"), (1, "a b c y")]), 3
    )
    assert sorted(row.n_removed for row in deduplicated_df.collect()) == [0, 3]


@pytest.mark.parametrize("texts", [[], [None, "too short"]])
def test_empty_input_and_texts_shorter_than_window_are_unchanged(spark, texts):
    assert_repeated_passages_removed(spark, texts, 20)
