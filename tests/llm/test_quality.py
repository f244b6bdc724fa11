import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from roamrank.llm import quality
from roamrank.llm.queries import read_documents
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    windows,
    add_conflicting_columns,
    words_of,
)
from tests.support import assert_rows_equal, get_sample_dir


def brute_force_quality_metrics(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigram_counts = Counter(windows(words, 3))
    repeat_starts = [
        start
        for start, trigram in enumerate(windows(words, 3))
        if trigram_counts[trigram] > 1
    ]
    repeated_positions = {
        start + offset for start in repeat_starts for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    counts = len(words), len("".join(words)), n_symbols, len(lines) - len(set(lines))
    return *counts, len(repeated_positions), base_failed


def test_text_metrics_match_brute_force(spark):
    rng = random.Random(1)
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices("aA#😀  \n\r", k=n)) for n in range(300)
    ]
    passage = generate_text(rng, 15)
    texts += [
        generate_text(rng, 100_000, 60),
        *(f"{passage} {generate_text(rng, n)} {passage}" for n in (29, 30)),
    ]
    columns = (
        "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
    )
    actual_df = quality.compute_text_metrics(
        make_documents_df(spark, enumerate(texts))
    ).select("row.doc_id", *columns)
    assert_rows_equal(
        actual_df,
        [
            (doc_id, *brute_force_quality_metrics(text))
            for doc_id, text in enumerate(texts)
        ],
    )


def test_quality_filter_uses_per_cohort_bounds(spark, any_size):
    rng = random.Random(2)

    def generate_markup_text():
        return generate_text(rng, 80).replace(" ", " #", 30)

    valid_rows = [
        (doc_id, generate_text(rng, 80), "en", "books") for doc_id in range(150)
    ]
    valid_rows += [
        (doc_id, generate_markup_text(), "en", None) for doc_id in range(150, 190)
    ]
    valid_rows += [
        (doc_id, generate_text(rng, 80), None, "web") for doc_id in range(190, 230)
    ]
    valid_rows += [
        (None, generate_text(rng, 80), "en", "rare"),
        (230, generate_markup_text(), "rare", "web"),
    ]
    rejected_rows = [
        (301, generate_markup_text(), "en", "rare"),
        (302, generate_markup_text(), None, "web"),
    ]
    rejected_rows += [(303, generate_markup_text(), "en", "books")] * 500
    rejected_rows += [
        (304, generate_text(rng, 80).upper(), "en", "books"),
        (305, None, "en", "books"),
    ]
    docs = add_conflicting_columns(
        make_documents_df(spark, valid_rows + valid_rows[:1] + rejected_rows)
    )
    filtered_df = quality.drop_low_quality(docs)
    assert filtered_df.dtypes == docs.dtypes
    assert_rows_equal(
        filtered_df.select("doc_id", "text", "lang", "source"),
        valid_rows + valid_rows[:1],
    )


def test_outlier_bounds_from_merged_sketches_match_full_dataset(spark):
    rng = random.Random(3)
    lengths = [rng.randrange(1, 200) for _ in range(400)]
    rows = [
        (doc_id, f"{doc_id:03d}" + "x" * length)
        for doc_id, length in enumerate(lengths)
    ]
    full_sketch, first_sketch, second_sketch = (
        quality.sketch_signals(
            quality.compute_text_metrics(make_documents_df(spark, subset))
        )
        for subset in (rows, rows[:90], rows[90:])
    )
    (merged_bounds,) = quality.compute_outlier_bounds(
        first_sketch.union(second_sketch), F.col("cohort")
    ).collect()
    assert [merged_bounds] == quality.compute_outlier_bounds(
        full_sketch, F.col("cohort")
    ).collect()
    q1, q3 = np.quantile(lengths, [0.25, 0.75]) + 3
    assert merged_bounds.high["word_length"] == pytest.approx(
        q3 + 3 * (q3 - q1), rel=0.03
    )


def test_verdicts_agree_with_held_out_labels(spark):
    verdicts_df = quality.evaluate_quality(
        read_documents(spark, get_sample_dir())
    ).select("row.doc_id", "*")
    labelled_df = verdicts_df.join(
        spark.read.parquet(f"{get_sample_dir()}/labels.parquet"), "doc_id"
    )
    pass_rates_df = (
        labelled_df.where("n_words >= 50")
        .groupBy("quality")
        .agg(F.expr("avg(int(kept))"))
    )
    pass_rates = dict(pass_rates_df.collect())
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.05


def test_empty_input_returns_no_verdicts(spark):
    assert quality.evaluate_quality(make_documents_df(spark, [])).collect() == []
