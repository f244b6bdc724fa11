import random

import numpy as np
import pyarrow as pa

from roamrank.llm.ragged import RaggedArray, split_batches, rebatch_by_group
from roamrank.llm.words import WordSpans, shingle_sets
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, get_shingles, words_of


def test_word_hashes_are_consistent_and_do_not_collide():
    rng = random.Random(1)
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices("aaaaaaab\0 \n", k=300)) for _ in range(200)
    ]
    hashes = WordSpans.of(pa.array(["left out", *texts])[1:]).hashes()
    assert hashes.lengths.tolist() == [len(words_of(text)) for text in texts]
    words = [word for text in texts for word in words_of(text)]
    assert (
        len(set(zip(words, hashes.values)))
        == len(set(words))
        == len(set(hashes.values))
    )


def test_hashed_shingle_sets_preserve_intersection_sizes():
    rng = random.Random(2)
    texts = EDGE_CASE_TEXTS + [
        generate_text(rng, n, vocabulary=2) for n in range(1, 40)
    ]
    hashed = [set(row) for row in shingle_sets(pa.array(texts)).to_lists().to_pylist()]
    unhashed = [get_shingles(text) for text in texts]
    actual, expected = (
        [len(a & b) for a in sets for b in sets] for sets in (hashed, unhashed)
    )
    assert actual == expected


def test_ragged_array_round_trips_through_bytes():
    original = RaggedArray.of(np.arange(6, dtype=np.uint32), np.array([0, 2, 0, 4]))
    decoded = RaggedArray.from_bytes(original.to_bytes()[1:], np.uint32)
    assert decoded.to_lists().to_pylist() == [[0, 1], [], [2, 3, 4, 5]]
    assert decoded.sums(decoded.values).tolist() == [1, 0, 14]


def test_batches_split_by_size_and_rebatching_keeps_groups_intact():
    table = pa.table(
        {"group": sorted(list(range(30)) * 4), "text": ["ten bytes!"] * 120}
    )
    assert max(map(len, split_batches(table.to_batches(50), limit=100))) == 10
    grouped_batches = list(
        rebatch_by_group(table.to_batches(7), "group", "text", limit=100)
    )
    assert [len(batch) for batch in grouped_batches] == [12] * 10
    assert pa.Table.from_batches(grouped_batches).equals(table)
