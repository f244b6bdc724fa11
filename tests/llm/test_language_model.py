import math
import random
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyarrow import fs

from roamrank.llm import gram_tables, language_model
from roamrank.llm.gram_tables import to_arrow_uri
from roamrank.llm.language_model import LanguageModel
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    windows,
    add_conflicting_columns,
    words_of,
)

START, END = 0, 1


def get_ngrams(text, order):
    return windows([START] * (order - 1) + words_of(text, fold=True) + [END], order)


def build_reference_model(texts, order):
    """Return a function giving the modified Kneser-Ney probability of an n-gram's last token."""
    counts_by_order = [
        Counter(ngram for text in texts for ngram in get_ngrams(text, order))
    ]
    while len(counts_by_order) < order:
        counts_by_order.insert(0, Counter(ngram[1:] for ngram in counts_by_order[0]))
    context_totals = defaultdict(float)
    backoff_mass = defaultdict(float)
    discounted_counts = defaultdict(float)
    for counts in counts_by_order:
        n, discounts = Counter(counts.values()), [0.5, 1, 1.5]
        if all(n[c] for c in (1, 2, 3, 4)):
            y = n[1] / (n[1] + 2 * n[2])
            estimates = [c - (c + 1) * y * n[c + 1] / n[c] for c in (1, 2, 3)]
            discounts = estimates if min(estimates) > 0 else discounts
        for ngram, count in counts.items():
            context_totals[ngram[:-1]] += count
            backoff_mass[ngram[:-1]] += discounts[min(count, 3) - 1]
            discounted_counts[ngram] = count - discounts[min(count, 3) - 1]

    def probability(ngram):
        lower_order_prob = (
            probability(ngram[1:])
            if len(ngram) > 1
            else 1 / (len(counts_by_order[0]) + 1)
        )
        total = context_totals[ngram[:-1]]
        return (
            (discounted_counts[ngram] + backoff_mass[ngram[:-1]] * lower_order_prob)
            / total
            if total
            else lower_order_prob
        )

    return probability


def generate_zipf_text(rng, n_words):
    """Generate text with Zipf-like word frequencies and correlated consecutive words."""
    words = [0]
    while len(words) < n_words:
        words.append(
            words[-1] % 97 + 1 if rng.random() < 0.5 else int(rng.paretovariate(0.4))
        )
    return " ".join(f"w{word}" for word in words)


def score_texts(spark, model, texts):
    scores_df = add_conflicting_columns(
        make_documents_df(spark, enumerate(texts))
    ).select(model.score("text"))
    return [row[0] for row in scores_df.collect()]


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_match_reference_model(spark, monkeypatch, order):
    monkeypatch.setattr(language_model, "TEXT_BYTES_PER_SHARD", 20_000)
    rng = random.Random(order)
    train_texts = [
        generate_zipf_text(rng, n) for n in (*range(1, 120), 30_000)
    ] + EDGE_CASE_TEXTS * 2
    test_texts = (
        train_texts[::7]
        + EDGE_CASE_TEXTS
        + [generate_zipf_text(rng, 200), "never seen W1 w2"]
    )
    model = LanguageModel.train(
        add_conflicting_columns(make_documents_df(spark, enumerate(train_texts))),
        order=order,
    )
    probability = build_reference_model(train_texts, order)
    unigram_counts = Counter(
        ngram for text in train_texts for ngram in get_ngrams(text, 1)
    )
    assert model.n_tokens == unigram_counts.total()
    for text, actual in zip(test_texts, score_texts(spark, model, test_texts)):
        frequencies = [unigram_counts[ngram] for ngram in get_ngrams(text, 1)]
        score = sum(math.log10(probability(ngram)) for ngram in get_ngrams(text, order))
        laplace_score = sum(
            math.log10((n + 1) / (model.n_tokens + len(unigram_counts) + 1))
            for n in frequencies
        )
        expected = (
            len(frequencies),
            sum(map(bool, frequencies)),
            laplace_score,
            score,
            10 ** (-score / len(frequencies)),
        )
        assert tuple(actual) == pytest.approx(expected, rel=1e-9)


def test_saved_model_beats_unigram_baseline_on_held_out_text(spark, output):
    rng = random.Random(5)
    train_df = make_documents_df(
        spark, [(n, generate_zipf_text(rng, 300)) for n in range(100)]
    )
    LanguageModel.train(train_df, output)
    with pytest.raises(FileExistsError):
        LanguageModel.train(train_df, output)
    model = LanguageModel.load(spark, output)
    held_out, noise = score_texts(
        spark, model, [generate_zipf_text(rng, 2_000), generate_text(rng, 2_000)]
    )
    assert held_out.score > 0.9 * held_out.unigram_score
    assert noise.perplexity > 20 * held_out.perplexity


def test_model_trained_on_empty_corpus_can_score_texts(spark):
    model = LanguageModel.train(make_documents_df(spark, []))
    assert list(map(tuple, score_texts(spark, model, ["a b"]))) == [(3, 0, 0, 0, 1)]
    assert score_texts(spark, model, []) == []


def test_aggregates_hot_key_incrementally_and_fetches_remote_shards(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(gram_tables, "PENDING_ENTRIES", 3)
    remote_fs = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    monkeypatch.setattr(
        gram_tables.NGramTable, "_path", lambda _, shard: (remote_fs, f"table/{shard}")
    )
    table = gram_tables.NGramTable("", 1, 2)
    hashes = np.array([0, 2**63, 2**64 - 1], np.uint64)
    list(table.write([table.parts(hashes[[0, 2, 2]], np.tile([1, 0.5], (3, 1)))] * 10))
    assert table.lookup(hashes).tolist() == [[10, 0, 20], [5, 0, 10]]


def make_stored_count_table(table_dir, n_shards, n_hashes):
    """Write an n-gram table with distinct counts per hash and return it with its hashes."""
    hashes = np.random.default_rng(1).integers(0, 2**64, n_hashes, np.uint64)
    table = gram_tables.NGramTable(table_dir.as_uri(), n_shards, 2)
    list(
        table.write([table.parts(hashes, np.arange(1, n_hashes + 1)[:, None] * [1, 2])])
    )
    return table, hashes


@pytest.mark.parametrize("bits", [1, 16, 17, 48, 64])
def test_factorize_keys_matches_numpy_unique(bits):
    uniform_keys = np.random.default_rng(bits).integers(0, 2**bits, 5_000, np.uint64)
    hot_keys = uniform_keys[np.arange(5_000) % 3]
    keys_with_outlier = np.append(uniform_keys, np.uint64(2**64 - 1))
    for keys in (
        uniform_keys,
        np.append(uniform_keys, hot_keys),
        keys_with_outlier,
        uniform_keys[:1],
        uniform_keys[:0],
    ):
        actual, expected = gram_tables.factorize_keys(keys), np.unique(
            keys, return_inverse=True
        )
        assert [array.tolist() for array in actual] == [
            array.tolist() for array in expected
        ]


def test_lookup_deduplicates_hashes_before_searching(tmp_path, monkeypatch):
    table, hashes = make_stored_count_table(tmp_path, 4, 100)
    original_search = gram_tables._first_from
    searched_hashes = []

    def search_spy(entries, sparse_index, query_hashes):
        searched_hashes.extend(query_hashes)
        return original_search(entries, sparse_index, query_hashes)

    monkeypatch.setattr(gram_tables, "_first_from", search_spy)
    query_hashes = np.tile(np.array([hashes[6], 0, hashes[2]], np.uint64), 500)
    assert table.lookup(query_hashes).tolist() == [[7, 0, 3] * 500, [14, 0, 6] * 500]
    assert len(searched_hashes) == 3
    assert table.lookup(query_hashes[:0], 1).shape == (1, 0)


def test_lookup_does_not_copy_counts_of_entire_shards(tmp_path):
    table, hashes = make_stored_count_table(tmp_path, 8, 200_000)
    tracemalloc.start()
    try:
        actual = table.lookup(hashes[:100], 1)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert actual.tolist() == [list(range(1, 101))]
    assert peak_bytes < 500_000


def test_model_paths_are_converted_to_pyarrow_uris():
    assert to_arrow_uri("s3a://bucket/s3a:model") == "s3://bucket/s3a:model"
    for uri in ("file:/shared/model", "hdfs://host:8020/model", "gs://bucket/model"):
        assert to_arrow_uri(uri) == uri
