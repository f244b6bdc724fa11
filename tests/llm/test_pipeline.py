import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from roamrank.llm.tokenizing import resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    generate_text,
    add_conflicting_columns,
)


def write_documents(spark, rows, data_dir):
    docs = add_conflicting_columns(
        make_documents_df(spark, rows).withColumn(
            "n_chars", F.length("text").cast("long")
        )
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    return docs.dtypes


def test_each_stage_transforms_previous_stage_output(spark, tmp_path, monkeypatch):
    rng = random.Random(1)
    clean_texts = {doc_id: generate_text(rng, 150) for doc_id in range(40)} | {
        40: generate_text(rng, 20_000)
    }
    passage = " ".join(clean_texts[3].split()[:60])
    unique_text = generate_text(rng, 100)
    duplicate_rows = [
        (50, clean_texts[1]),
        (51, apply_random_edits(rng, clean_texts[2], 2)),
        (5, clean_texts[5]),
    ]
    low_quality_rows = [
        (60, generate_text(rng, 90).replace(" ", "### ")),
        *enumerate(EDGE_CASE_TEXTS, start=61),
    ]
    rows = [
        *clean_texts.items(),
        *duplicate_rows,
        *low_quality_rows,
        (None, f"{passage} {unique_text}", None, None),
    ]
    expected_dtypes = write_documents(spark, rows, tmp_path)
    stage_inputs = []

    def make_stage_spy(stage):
        def run(spark, docs, sf_dir):
            assert (
                docs.dtypes == expected_dtypes
                and docs.where("n_chars != length(text)").isEmpty()
            )
            stage_inputs.append(
                Counter(map(tuple, docs.select("doc_id", "text").collect()))
            )
            return stage(spark, docs, sf_dir)

        return run

    stages = [(name, make_stage_spy(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    segments = corpus_pipeline.run(spark, str(tmp_path)).collect()

    raw, filtered, deduplicated, passages_removed, mixed = stage_inputs
    assert filtered == raw - Counter(low_quality_rows)
    assert deduplicated == filtered - Counter(duplicate_rows)
    assert passages_removed == Counter([*clean_texts.items(), (None, unique_text)])
    assert mixed.keys() == passages_removed.keys() and set(mixed.values()) == {1, 2}

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    expected_tokens = Counter()
    packed_tokens = Counter()
    for doc_id, text in mixed.elements():
        expected_tokens.update(
            (doc_id, *token) for token in enumerate(tokenizer.encode(text).ids + [0])
        )
    for segment in segments:
        token_ids = np.frombuffer(segment.ids, "<u4").tolist()
        packed_tokens.update(
            (segment.doc_id, *token) for token in enumerate(token_ids, segment.start)
        )
    assert packed_tokens == expected_tokens


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    write_documents(spark, [], tmp_path)
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
