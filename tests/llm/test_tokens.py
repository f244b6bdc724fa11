import itertools
import os
import random
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from roamrank.llm import packing, token_counts, tokenizing
from roamrank.llm.tokenizing import Vocabulary, resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal

FRAGMENTS = [
    *"aB7 .,'!<|>_-\n\t\r\x0b\x0c\x00éÿ×Яſ漢😀²",
    *tokenizing.EXTRA_WHITESPACE_CHARS,
    *["  ", " ", " ", "'s", "'ll", "word", "<|endoftext|>", "<|endof"],
    "\N{COMBINING ACUTE ACCENT}",
]


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def generate_edge_case_texts(count):
    rng = random.Random(count)
    return EDGE_CASE_TEXTS + [
        "".join(rng.choices(FRAGMENTS, k=n % 40)) for n in range(count)
    ]


def test_pre_tokenization_preserves_token_ids(spark, encode, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED", 50)
    encoder = Vocabulary.load(spark).text_encoder()
    for texts in (
        generate_edge_case_texts(5_000),
        generate_edge_case_texts(100),
        [None],
    ):
        actual = encoder(pa.array(texts, pa.string())).to_lists().to_pylist()
        assert actual == list(map(encode, texts))


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(
            spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


@pytest.mark.parametrize("max_common", [0, 30, 500_000])
def test_token_counts_match_reference_tokenizer(spark, encode, monkeypatch, max_common):
    monkeypatch.setattr(token_counts, "MAX_COMMON", max_common)
    rows = list(
        enumerate(
            [*generate_edge_case_texts(200), generate_text(random.Random(0), 50_000)]
        )
    )
    rows += [*rows[5:30], (5, "another text"), (None, "no id"), (None, "no id")]
    expected = [
        (doc_id, len((text or "").encode()), len(encode(text))) for doc_id, text in rows
    ]
    assert_rows_equal(
        token_counts.count_tokens(
            add_conflicting_columns(make_documents_df(spark, rows))
        ),
        expected,
    )


def test_best_fit_emits_fullest_window_when_none_fits():
    def get_segment_lengths(max_padding):
        packer = packing.SequencePacker(length=10, capacity=2, max_padding=max_padding)
        closed_windows = list(
            packer.pack(
                packing.DocumentSegment(0, 0, n, bytes(4 * n)) for n in (5, 7, 2, 6, 24)
            )
        )
        return [
            [segment.length for segment in window.pieces]
            for window in closed_windows + packer.windows
        ]

    assert get_segment_lengths(max_padding=10) == [[7, 2], [10], [10], [6, 4], [5]]
    assert get_segment_lengths(max_padding=0) == [[7, 2, 1], [5, 5], [10], [10], [4]]


@pytest.mark.parametrize("length, merged_at_once", [(1024, 256), (64, 2)])
def test_each_token_is_packed_into_exactly_one_segment(
    spark, encode, monkeypatch, length, merged_at_once
):
    monkeypatch.setattr(packing, "MERGED_AT_ONCE", merged_at_once)
    rng = random.Random(length)
    texts = generate_edge_case_texts(50) + [
        generate_text(rng, n) for n in (*range(0, 600, 4), 30_000)
    ]
    docs = add_conflicting_columns(
        make_documents_df(spark, enumerate(texts), n_partitions=5)
    )
    packed_df = packing.pack_documents(docs, length=length, open_windows=6)
    segments = packed_df.orderBy("doc_id", "start").collect()
    tokens_by_doc = [[] for _ in texts]
    for segment in segments:
        assert (segment.start, 4 * segment.length) == (
            len(tokens_by_doc[segment.doc_id]),
            len(segment.ids),
        )
        tokens_by_doc[segment.doc_id] += np.frombuffer(segment.ids, "<u4").tolist()
    assert tokens_by_doc == [encode(text) + [0] for text in texts]
    assert all(
        segment.doc_tokens == len(tokens_by_doc[segment.doc_id]) for segment in segments
    )

    sequences = {
        row[0]: row for row in packing.assemble_sequences(packed_df, length).collect()
    }
    segments.sort(key=attrgetter("sequence_id", "offset"))
    padding_lengths = []
    for sequence_id, sequence_segments in itertools.groupby(
        segments, attrgetter("sequence_id")
    ):
        token_bytes = b""
        for segment in sequence_segments:
            assert 4 * segment.offset == len(token_bytes)
            token_bytes += segment.ids
        assert sequences[sequence_id].ids == token_bytes.ljust(4 * length, b"\0")
        padding_lengths.append(length - sum(sequences[sequence_id].piece_lengths))
    assert (
        min(padding_lengths) >= 0 and sorted(padding_lengths)[-2] <= packing.MAX_PADDING
    )


def test_packing_keeps_duplicate_rows_and_null_ids(spark):
    packed_df = packing.pack_documents(
        make_documents_df(spark, [(1, "a"), (1, "a"), (None, None)])
    )
    assert_rows_equal(
        packed_df.select("doc_id", "start", "length"),
        [(1, 0, 2), (1, 0, 2), (None, 0, 1)],
    )
    assert packed_df.select("sequence_id").distinct().count() == 1


def test_empty_input_returns_no_counts_or_segments(spark):
    assert token_counts.count_tokens(make_documents_df(spark, [])).collect() == []
    assert packing.pack_documents(make_documents_df(spark, [])).collect() == []
