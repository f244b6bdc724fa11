import random

import pytest
from pyspark.sql import functions as F

from roamrank.llm import fingerprints
from roamrank.llm.fingerprints import fingerprint
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    generate_text,
    get_shingles,
    add_conflicting_columns,
)


def compare_fingerprints(spark, pairs):
    pairs_df = spark.createDataFrame(pairs, "a string, b string").coalesce(2)
    a, b = F.col("a"), F.col("b")
    return (
        pairs_df.withColumns({"a": fingerprint(a), "b": fingerprint(b)})
        .select(
            fingerprints.estimate_jaccard(a, b),
            fingerprints.estimate_containment(a, b),
            fingerprints.estimate_distinct_shingles(a),
            fingerprints.from_hex(fingerprints.to_hex(a)) == a,
        )
        .collect()
    )


def compute_exact_metrics(a, b):
    a, b = get_shingles(a), get_shingles(b)
    return (
        len(a & b) / len(a | b) if a | b else 1,
        len(a & b) / len(a) if a else 1,
        len(a),
    )


def test_estimates_are_exact_for_short_and_edge_case_texts(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        text := generate_text(rng, 50),
        apply_random_edits(rng, text, 3),
        text.upper(),
    ]
    pairs = [(a, b) for a in texts for b in texts]
    assert list(map(tuple, compare_fingerprints(spark, pairs))) == [
        (*compute_exact_metrics(*pair), True) for pair in pairs
    ]


def test_estimates_are_within_tolerance_for_long_texts(spark):
    rng = random.Random(2)
    texts = [generate_text(rng, 2_000) for _ in range(20)] + [
        generate_text(rng, 400_000)
    ]
    pairs = [
        (text, apply_random_edits(rng, text, 20 * n)) for n, text in enumerate(texts)
    ]
    pairs.append((texts[0], f"{texts[1]} {texts[0]}"))
    for pair, (jaccard, containment, n_shingles, _) in zip(
        pairs, compare_fingerprints(spark, pairs)
    ):
        expected = compute_exact_metrics(*pair)
        assert (jaccard, containment) == pytest.approx(expected[:2], abs=0.14)
        assert n_shingles == pytest.approx(expected[2], rel=0.3)


def test_merged_fingerprints_of_overlapping_chunks_match_full_text(spark):
    words = generate_text(random.Random(3), 3_000).split()
    chunks = [" ".join(words[start : start + 104]) for start in range(0, 3_000, 100)]
    rows = [(None, chunk) for chunk in chunks * 2] + [(1, None), (2, "a b"), (2, None)]
    fingerprints_df = add_conflicting_columns(
        make_documents_df(spark, rows)
    ).withColumn("fingerprint", fingerprint("text"))
    full_texts_df = make_documents_df(
        spark, [(None, " ".join(words)), (1, ""), (2, "A  b")]
    )
    expected = dict(full_texts_df.select("doc_id", fingerprint("text")).collect())
    assert (
        dict(
            fingerprints.merge_fingerprints_by_group(
                fingerprints_df, ["doc_id"]
            ).collect()
        )
        == expected
    )


def test_empty_input_returns_no_fingerprints(spark):
    fingerprints_df = make_documents_df(spark, []).withColumn(
        "fingerprint", fingerprint("text")
    )
    assert (
        fingerprints.merge_fingerprints_by_group(fingerprints_df, ["source"]).collect()
        == []
    )
