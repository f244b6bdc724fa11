"""Check that results are unchanged when tasks fail after producing all output and are retried."""

import random

import pytest
from pyspark import TaskContext

from roamrank.llm import near_duplicates, packing, substrings, token_counts
from roamrank.llm.language_model import LanguageModel
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    generate_text,
)


def score_texts(docs):
    return docs.select("doc_id", LanguageModel.train(docs).score("text"))


OPERATORS = (
    near_duplicates.similarity_classes,
    substrings.drop_repeated_passages,
    token_counts.count_tokens,
    packing.pack_documents,
    score_texts,
)


def make_flaky_map_in_arrow(map_in_arrow, marker_dir):
    """Wrap ``mapInArrow`` so each task's first attempt fails after yielding its last batch.

    Each injected failure creates a marker file in ``marker_dir``.
    """

    def flaky_map_in_arrow(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            task_context = TaskContext.get()
            if task_context.attemptNumber() == 0:
                (marker_dir / str(task_context.taskAttemptId())).touch()
                raise RuntimeError("a failure made up for the test")

        return map_in_arrow(df, fail_first_attempt, schema)

    return flaky_map_in_arrow


@pytest.mark.parametrize("operator", OPERATORS, ids=lambda operator: operator.__name__)
def test_task_retries_are_idempotent(spark, monkeypatch, tmp_path, operator):
    rng = random.Random(1)
    texts = [generate_text(rng, 200) for _ in range(20)]
    texts += [
        *texts[:3],
        *(apply_random_edits(rng, text, 2) for text in texts[:8]),
        *EDGE_CASE_TEXTS,
    ]
    docs = make_documents_df(spark, enumerate(texts), n_partitions=2)
    expected = sorted(operator(docs).collect())

    monkeypatch.setattr(
        type(docs),
        "mapInArrow",
        make_flaky_map_in_arrow(type(docs).mapInArrow, tmp_path),
    )
    assert sorted(operator(docs).collect()) == expected
    assert any(tmp_path.iterdir())
