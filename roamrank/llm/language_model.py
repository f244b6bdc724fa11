"""An interpolated modified Kneser-Ney word model (Chen and Goodman, 1998) for perplexity scoring.

Each text is tokenized into ASCII-lowercased words followed by an end token; start tokens pad the
context of the first words. No n-grams are pruned. Training builds one table per n-gram length, with
one pass over the texts for each, from the highest order down.

Kneser-Ney needs the number of distinct words before and after an n-gram. Each occurrence of a
higher-order n-gram contributes the reciprocal of its count, looked up in the completed higher-order
table, so these distinct counts are plain sums too. Tasks pre-aggregate them before the shuffle, and
n-grams never need to be grouped by context.

Scoring needs no shuffle: workers memory-map the tables and share them through the page cache. It is
fast as long as the model, about eight bytes per training token, fits in one machine's memory.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roamrank.llm.corpus import make_batched_text_udf, workspace
from roamrank.llm.gram_tables import SHARD_PART_SCHEMA, NGramTable
from roamrank.llm.ragged import RaggedArray, split_batches, concat_ranges
from roamrank.llm.words import extend_hashes, lowercase_word_hashes, mix64
from roamrank.scaling.joins import repartition_for_fanout
from roamrank.storage import files
from roamrank.storage.scratch import allocate_scratch_folder

ORDER = 3
TEXT_BYTES_PER_SHARD = 4 * 2**20
# Discounts for counts of 1, 2 and 3+, used when there are too few n-grams to estimate them.
FALLBACK_DISCOUNTS = [0.5, 1.0, 1.5]

# A table stores each n-gram's raw count and adjusted count: the number of distinct preceding words,
# or the raw count again at the highest order. Lower-order tables also store the sum of the adjusted
# counts of each n-gram's continuations, and how many of those counts are 1, 2 and 3+.
_GRAM_FIELDS, _CONTEXT_FIELDS = 2, 4
_START, _END = mix64(np.array([1, 2], np.uint64))
_SUMMARY_FIELDS = [
    "n_tokens",
    "total",
    "once",
    "twice",
    "thrice",
    "four_times",
    "n_grams",
]
_SCORE_SCHEMA = (
    "n_tokens long, n_known long, unigram_score double, score double, perplexity double"
)


@dataclass(frozen=True)
class LanguageModel:
    """An n-gram model with a count table and summary statistics per order, from unigrams up."""

    tables: Sequence[NGramTable]
    summaries: Sequence[dict]

    @classmethod
    def train(
        cls, docs: DataFrame, folder: str = "", order: int = ORDER
    ) -> LanguageModel:
        """Train on the full texts of ``docs``, saving to a new ``folder`` all executors can access.

        Duplicate rows are each counted, and a null or empty text counts as one end token. Without a
        folder, the model lasts only for the session. If ``docs`` is empty, the model treats every
        token as the unknown word.
        """
        if order < 1:
            raise ValueError(f"a model needs an order of at least 1, not {order}")
        spark = docs.sparkSession
        texts = docs.select("text")
        folder = folder or allocate_scratch_folder(spark, "model")
        if files.list_names(spark, folder):
            raise FileExistsError(f"{folder} is not empty")
        n_bytes = texts.agg(
            F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1)
        ).first()[0]
        n_shards = (n_bytes or 0) // TEXT_BYTES_PER_SHARD + 1
        tables = _get_ngram_tables(spark, folder, order, n_shards)
        summaries = []
        higher_order_table = None
        with workspace(spark):
            for length in range(order, 0, -1):
                summaries.insert(
                    0,
                    _write_ngram_table(
                        tables[length - 1], texts, length, higher_order_table
                    ),
                )
                higher_order_table = tables[length - 1]
        files.write_json(
            spark, f"{folder}/model.json", {"n_shards": n_shards, "counts": summaries}
        )
        return cls(tables, summaries)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LanguageModel:
        metadata = files.read_json(spark, f"{folder}/model.json")
        if metadata is None:
            raise FileNotFoundError(f"there is no finished model in {folder}")
        return cls(
            _get_ngram_tables(
                spark, folder, len(metadata["counts"]), metadata["n_shards"]
            ),
            metadata["counts"],
        )

    @property
    def n_tokens(self) -> int:
        """The number of tokens the model was trained on."""
        return self.summaries[0]["n_tokens"]

    def score(self, text: Column | str) -> Column:
        """Return a struct of scores per text. A null or empty text is scored as just the end token.

        ``score`` is the full text's log10 probability and ``perplexity`` is the inverse per-token
        probability. ``n_known`` of its ``n_tokens`` were seen in training; the rest map to a single
        unknown word. ``unigram_score`` is a baseline from a unigram model with add-one smoothing.
        """
        return make_batched_text_udf(
            partial(_score_texts, self.tables, self.summaries), _SCORE_SCHEMA
        )(text)


def _score_texts(
    tables: Sequence[NGramTable], summaries: Sequence[dict], texts: pa.Array
) -> pa.Array:
    tokens = _tokenize(texts)
    unigram_stats = summaries[0]
    vocab_size = unigram_stats["n_grams"] + 1
    n_three_plus = (
        unigram_stats["n_grams"] - unigram_stats["once"] - unigram_stats["twice"]
    )
    context = np.array(
        [
            [unigram_stats["total"]],
            [unigram_stats["once"]],
            [unigram_stats["twice"]],
            [n_three_plus],
        ]
    )
    probs, unigram_counts = 1 / vocab_size, None
    for table, summary, ngrams in zip(tables, summaries, _grams(tokens)):
        fields = table.lookup(ngrams)
        unigram_counts = fields[0] if unigram_counts is None else unigram_counts
        discounts, adjusted, total = _estimate_discounts(summary), fields[1], context[0]
        discounted = (
            adjusted
            - np.array([0, *discounts])[np.minimum(adjusted, 3).astype(np.int64)]
        )
        backoff_mass = sum(discount * n for discount, n in zip(discounts, context[1:]))
        probs = np.where(
            total > 0, (discounted + backoff_mass * probs) / np.maximum(total, 1), probs
        )
        context = np.roll(fields[_GRAM_FIELDS:], 1, axis=1)

    unigram_probs = (unigram_counts + 1) / (unigram_stats["n_tokens"] + vocab_size)
    probs[tokens.starts] = unigram_probs[tokens.starts] = 1
    n_tokens = tokens.lengths - 1
    score = tokens.sums(np.log10(probs))
    return pc.make_struct(
        n_tokens,
        tokens.sums(unigram_counts > 0, np.int64),
        tokens.sums(np.log10(unigram_probs)),
        score,
        10 ** (-score / n_tokens),
        field_names=["n_tokens", "n_known", "unigram_score", "score", "perplexity"],
    )


def _get_ngram_tables(
    spark: SparkSession, folder: str, order: int, n_shards: int
) -> list[NGramTable]:
    base_uri = files.qualify_path(spark, folder)
    return [
        NGramTable(
            f"{base_uri}/{n}-grams",
            n_shards,
            _GRAM_FIELDS + _CONTEXT_FIELDS * (n < order),
        )
        for n in range(1, order + 1)
    ]


def _estimate_discounts(summary: dict) -> list[float]:
    """Estimate discounts for adjusted counts of 1, 2 and 3+ from the counts of counts 1 to 4."""
    n = [summary[name] for name in ("once", "twice", "thrice", "four_times")]
    if not all(n):
        return FALLBACK_DISCOUNTS
    ratio = n[0] / (n[0] + 2 * n[1])
    estimates = [
        count - (count + 1) * ratio * n[count] / n[count - 1] for count in (1, 2, 3)
    ]
    return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS


def _tokenize(texts: pa.Array) -> RaggedArray:
    """Tokenize each text into a start token, its word hashes and an end token."""
    words = lowercase_word_hashes(texts)
    tokens = RaggedArray.of(
        np.full(len(words.values) + 2 * len(words), _END), words.lengths + 2
    )
    tokens.values[tokens.starts] = _START
    tokens.values[concat_ranges(tokens.starts + 1, words.lengths)] = words.values
    return tokens


def _grams(tokens: RaggedArray) -> Iterator[np.ndarray]:
    """Yield the hashes of the n-grams ending at each token, for n = 1, 2, and so on."""
    ngrams = tokens.values
    while True:
        yield ngrams
        ngrams = extend_hashes(np.roll(ngrams, 1), tokens.values)
        ngrams[tokens.starts] = _START


def _write_ngram_table(
    table: NGramTable, texts: DataFrame, length: int, above: NGramTable | None
) -> dict:
    """Write the table for one n-gram length and return its summary statistics."""
    partial_counts_df = texts.mapInArrow(
        partial(_count_ngrams, table, length, above), SHARD_PART_SCHEMA
    )
    shard_ids_df = texts.sparkSession.range(table.n_shards, numPartitions=1)
    parts_df = partial_counts_df.union(
        shard_ids_df.selectExpr("int(id)", "0", "NULL", "NULL")
    )
    partitioned_df = repartition_for_fanout(parts_df, "shard").sortWithinPartitions(
        "shard"
    )
    shard_stats_df = partitioned_df.mapInArrow(
        partial(_write, table), ", ".join(f"{n} long" for n in _SUMMARY_FIELDS)
    )
    return (
        shard_stats_df.agg(*[F.sum(name).alias(name) for name in _SUMMARY_FIELDS])
        .collect()[0]
        .asDict()
    )


def _count_ngrams(
    table: NGramTable,
    length: int,
    above: NGramTable | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        tokens = _tokenize(batch["text"])
        ngram_iter = _grams(tokens)
        for _ in range(length):
            ngrams = next(ngram_iter)
        token_mask = np.ones(len(ngrams))
        token_mask[tokens.starts] = 0
        increments = [token_mask, token_mask]
        if above is not None:
            raw_counts, adjusted = above.lookup(next(ngram_iter), _GRAM_FIELDS)
            weight = token_mask / np.maximum(raw_counts, 1)
            next_weight, next_count = np.roll(weight, -1), np.roll(adjusted, -1)
            context_stats = next_count, next_count == 1, next_count == 2, next_count > 2
            increments = [
                token_mask,
                weight,
                *(next_weight * stat for stat in context_stats),
            ]
        yield table.parts(ngrams, np.stack(increments).T)


def _write(
    table: NGramTable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for counts in table.write(batches):
        raw_counts, adjusted = counts[:, :_GRAM_FIELDS].T.astype(np.int64)
        counts_of_counts = np.bincount(np.minimum(adjusted, 5), minlength=6)
        values = [
            raw_counts.sum(),
            adjusted.sum(),
            *counts_of_counts[1:5],
            counts_of_counts[1:].sum(),
        ]
        yield pa.record_batch([[value] for value in values], names=_SUMMARY_FIELDS)
