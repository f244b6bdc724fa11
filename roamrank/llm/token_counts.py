"""Compute exact token counts without encoding whole documents.

Each distinct pre-token in the corpus is encoded once. A document's token count is the sum, over
its pre-tokens, of frequency times subword count. The most frequent pre-tokens are joined map-side
against a size-bounded broadcast table. Only the rare ones (a few percent) go through the shuffle
join, which therefore has no hot keys.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamrank.llm.corpus import doc_key_columns, repeat_rows, workspace
from roamrank.llm.ragged import MAX_BATCH_BYTES, split_batches
from roamrank.llm.tokenizing import SubwordEncoder, Vocabulary
from roamrank.storage.scratch import materialize

# Broadcast size limits: maximum number of pre-tokens, and maximum bytes per pre-token.
MAX_COMMON = 500_000
MAX_COMMON_PRE_TOKEN_LENGTH = 48

_DOC_ID_COLUMNS = ["doc_id", "doc_key"]
_FREQUENCY_SCHEMA = (
    "doc_id long, doc_key long, n_bytes long, common_tokens long,"
    " rare array<struct<pre_token: string, frequency: long>>"
)


def count_tokens(docs: DataFrame, tokenizer: str = "") -> DataFrame:
    """Return ``doc_id``, UTF-8 ``n_bytes`` and ``n_tokens`` per row, using the ``tokenizer`` file.

    No special tokens are added, but one that appears in the text counts as a single token. Null or
    empty texts have zero bytes and zero tokens. Duplicate rows are preserved.
    """
    spark = docs.sparkSession
    vocabulary = Vocabulary.load(spark, tokenizer)
    texts = docs.select(F.col("doc_id").cast("long"), *doc_key_columns(), "text").drop(
        "doc_order"
    )
    with workspace(spark) as persist_result:
        stats = materialize(compute_pre_token_stats(texts, vocabulary))
        count_fn = partial(
            _count_document_tokens,
            vocabulary,
            spark.sparkContext.broadcast(_collect_frequent_pre_tokens(stats)),
        )
        frequencies = materialize(texts.mapInArrow(count_fn, _FREQUENCY_SCHEMA))
        rare_counts = frequencies.select(*_DOC_ID_COLUMNS, F.inline("rare")).join(
            stats, "pre_token"
        )
        common_counts = frequencies.selectExpr(
            *_DOC_ID_COLUMNS, "n_bytes", "common_tokens AS n", "1 AS copies"
        )
        totals = (
            common_counts.union(
                rare_counts.selectExpr(
                    *_DOC_ID_COLUMNS, "0", "frequency * n_pieces", "0"
                )
            )
            .groupBy(*_DOC_ID_COLUMNS)
            .agg(
                F.max("n_bytes").alias("n_bytes"),
                F.expr("sum(n) div sum(copies)").alias("n_tokens"),
                F.sum("copies").alias("copies"),
            )
        )
        return persist_result(repeat_rows(totals, "copies").drop("doc_key"))


def compute_pre_token_stats(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each distinct ``pre_token`` with its ``occurrences`` and subword count ``n_pieces``."""
    counts_schema = "pre_token string, occurrences long"
    return (
        docs.select("text")
        .mapInArrow(partial(_count_pre_tokens, vocabulary), counts_schema)
        .groupBy("pre_token")
        .agg(F.sum("occurrences").alias("occurrences"))
        .mapInArrow(
            partial(_count_subword_tokens, vocabulary),
            f"{counts_schema}, n_pieces long",
        )
    )


def _collect_frequent_pre_tokens(stats: DataFrame) -> pa.Table:
    """Collect the most frequent repeated pre-tokens that fit within the broadcast size limits."""
    candidates = stats.where(
        f"occurrences > 1 AND octet_length(pre_token) <= {MAX_COMMON_PRE_TOKEN_LENGTH}"
    )
    bucketed = candidates.withColumn("grade", F.floor(4 * F.log2("occurrences")))
    remaining_capacity, cutoff_bucket = MAX_COMMON, 0
    for bucket, bucket_size in sorted(
        bucketed.groupBy("grade").count().collect(), reverse=True
    ):
        remaining_capacity -= bucket_size
        if remaining_capacity < 0:
            cutoff_bucket = bucket
            break
    return (
        bucketed.where(F.col("grade") > cutoff_bucket)
        .select("pre_token", "n_pieces")
        .toArrow()
    )


def _count_pre_tokens(
    vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, 2 * MAX_BATCH_BYTES):
        pre_tokens = vocabulary.split(batch["text"])
        occurrences = np.bincount(pre_tokens.texts.values)
        yield pa.record_batch(
            {"pre_token": pre_tokens.distinct, "occurrences": occurrences}
        )


def _count_subword_tokens(
    vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = SubwordEncoder(vocabulary.definition.value)
    for batch in batches:
        yield batch.append_column(
            "n_pieces", pa.array(encoder.encode(batch["pre_token"]).lengths)
        )


def _count_document_tokens(
    vocabulary: Vocabulary, common: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's token count for common pre-tokens and its rare pre-token frequencies."""
    for batch in split_batches(batches, 2 * MAX_BATCH_BYTES):
        pre_tokens = vocabulary.split(batch["text"])
        lookup_indices = pc.index_in(pre_tokens.distinct, common.value["pre_token"])
        subword_count_lookup = pc.fill_null(
            common.value["n_pieces"].take(lookup_indices), 0
        ).to_numpy()
        n_subwords = subword_count_lookup[pre_tokens.texts.values]

        rare = pre_tokens.texts.where(n_subwords == 0)
        n_distinct = max(len(pre_tokens.distinct), 1)
        composite_keys, frequency = np.unique(
            rare.owners() * n_distinct + rare.values, return_counts=True
        )
        rare_counts = pc.make_struct(
            pre_tokens.distinct.take(composite_keys % n_distinct),
            frequency,
            field_names=["pre_token", "frequency"],
        )
        offsets = np.searchsorted(
            composite_keys, n_distinct * np.arange(len(batch) + 1)
        ).astype(np.int32)
        yield pa.record_batch(
            {
                **{name: batch[name] for name in _DOC_ID_COLUMNS},
                "n_bytes": pc.fill_null(pc.binary_length(batch["text"]), 0).cast(
                    pa.int64()
                ),
                "common_tokens": pre_tokens.texts.sums(n_subwords),
                "rare": pa.ListArray.from_arrays(offsets, rare_counts),
            }
        )
