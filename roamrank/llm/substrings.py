"""Substring deduplication: remove passages seen earlier in the corpus, with one FM-index per shard.

A window is ``min_words`` consecutive words. Searching every shard for every document would be
quadratic, so the text is sharded by content to colocate identical windows:

1. A window's anchor is its minimizer, the lowest hash of its short n-grams (Roberts et al., 2004).
   Only anchors are shuffled, about one per seven words. A window with a unique anchor cannot repeat.
2. Each anchor takes its routing key from one text block that contains it. The anchors of a
   duplicated passage mostly select the same block, so the passage is shuffled as a single record.
3. Each shard indexes its passages and queries them against the index. A window is a duplicate if
   its matching statistic reaches ``min_words`` and its first occurrence is at an earlier position.
4. Hot anchors are salted across shards. The first occurrence of a window in each shard moves on to
   another pass, keyed by its own hash, until all remaining occurrences are in one shard.

Words are compared by their 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamrank.llm.corpus import (
    DOC_KEY_COLUMNS,
    doc_key_columns,
    make_batched_text_udf,
    row_struct,
    workspace,
)
from roamrank.llm.fm_index import FMIndex
from roamrank.llm.ragged import (
    RaggedArray,
    split_batches,
    rebatch_by_group,
    run_starts,
    concat_ranges,
)
from roamrank.llm.words import WordSpans, window_hashes
from roamrank.scaling.joins import lookup_join, repartition_for_fanout
from roamrank.storage.scratch import materialize

MIN_WORDS = 20
# Maximum windows per passage, so that a long document is distributed across many shards.
WINDOWS_PER_BLOCK = 512
# Target occurrences of one anchor or window per shard. A power of four, like the salt counts.
COPIES_PER_SHARD = 256
SHARD_WORDS = 250_000

_ANCHOR_SCHEMA = "doc_order long, doc_key long, anchor long, block int, recurs boolean"
_PASSAGE_SCHEMA = "doc_order long, doc_key long, start long, n_words long, route long, n_salts long, words binary"


def find_repeated_spans(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Return the key columns and repeated ``spans`` of each document that has any.

    A span is the ``start`` and ``n_words`` covered by consecutive repeated windows. A window repeats
    if the same words occur in an earlier document, or earlier in the same one. Spans may overlap.
    """
    if min_words < 1:
        raise ValueError(f"a window needs at least one word, not {min_words}")
    texts = docs.select(*doc_key_columns(), "text")
    with workspace(docs.sparkSession) as persist_result:
        routed = texts.dropDuplicates(DOC_KEY_COLUMNS).join(
            _route_repeated_anchors(texts, min_words), DOC_KEY_COLUMNS
        )
        passages = routed.mapInArrow(
            partial(_extract_passages, min_words), _PASSAGE_SCHEMA
        )
        pass_results = []
        while not pass_results or not passages.isEmpty():
            pass_results.append(materialize(_search(passages, min_words)))
            passages = pass_results[-1].where("route IS NOT NULL")
        repeated_spans = reduce(DataFrame.union, pass_results).where("route IS NULL")
        sorted_spans = F.sort_array(F.collect_list(F.struct("start", "n_words")))
        return persist_result(
            repeated_spans.groupBy(*DOC_KEY_COLUMNS).agg(sorted_spans.alias("spans"))
        )


def remove_repeated_spans(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Return each input ``row`` with its deduplicated ``text``, ``n_words`` and ``n_removed``.

    Every word in a repeated window is removed, along with its trailing whitespace. Matching is
    case-sensitive and uses the original text. Null texts and texts without repeats are unchanged.
    Duplicate rows count as one document: they get the same result and do not match each other.
    """
    remove_spans_udf = make_batched_text_udf(
        _remove_spans, "text string, n_words long, n_removed long"
    )
    return (
        docs.select(*doc_key_columns(), row_struct()).join(
            find_repeated_spans(docs, min_words), DOC_KEY_COLUMNS, "left"
        )
        # Wrap the UDF in a generator so that a downstream filter does not evaluate it again.
        .select("row", F.inline(F.array(remove_spans_udf("row.text", "spans"))))
    )


def drop_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Update texts with :func:`remove_repeated_spans` and drop documents that lose every word."""
    deduplicated = remove_repeated_spans(docs, min_words).where(
        "n_removed = 0 OR n_removed < n_words"
    )
    return deduplicated.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def _route_repeated_anchors(texts: DataFrame, min_words: int) -> DataFrame:
    """Return each document's ``routes`` for anchors that occur more than once in the corpus."""
    with workspace(texts.sparkSession) as persist_result:
        anchors = materialize(
            texts.mapInArrow(partial(_extract_anchors, min_words), _ANCHOR_SCHEMA)
        )
        salt_exponent = F.ceil(
            F.log2(F.greatest(F.count("*") / COPIES_PER_SHARD, F.lit(1))) / 2
        )
        repeated_anchors = materialize(
            anchors.groupBy("anchor")
            .agg(
                F.min(F.xxhash64("doc_key", "block")).alias("route"),
                F.pow(F.lit(4), salt_exponent).cast("long").alias("n_salts"),
                ((F.count("*") > 1) | F.bool_or("recurs")).alias("is_shared"),
            )
            .where("is_shared")
            .drop("is_shared")
        )
        routed = lookup_join(
            anchors.select("anchor", *DOC_KEY_COLUMNS), repeated_anchors, ["anchor"]
        )
        routes = F.collect_set(F.struct("anchor", "route", "n_salts")).alias("routes")
        return persist_result(routed.groupBy(*DOC_KEY_COLUMNS).agg(routes))


def _search(passages: DataFrame, min_words: int) -> DataFrame:
    """Run one search pass, returning repeated spans (null ``route``) and unresolved windows."""
    salt = F.expr(f"pmod(xxhash64(doc_key, start div {WINDOWS_PER_BLOCK}), n_salts)")
    partitioned = repartition_for_fanout(
        passages.withColumn("shard", F.xxhash64("route", salt)), "shard"
    )
    search = partial(_search_shards, min_words, SHARD_WORDS, COPIES_PER_SHARD)
    return partitioned.sortWithinPartitions("shard").mapInArrow(search, _PASSAGE_SCHEMA)


@dataclass(frozen=True)
class _AnchorRuns:
    """Runs of windows sharing a block and anchor. ``recurs`` flags an anchor repeated in its run."""

    row: np.ndarray
    start: np.ndarray
    n_windows: np.ndarray
    anchor: np.ndarray
    recurs: np.ndarray

    @classmethod
    def of(cls, words: RaggedArray, min_words: int) -> _AnchorRuns:
        ngram_size = max(2 * min_words // 5, 1)
        ngrams_per_window = min_words - ngram_size + 1
        rolling_min = hashes = window_hashes(words.values, ngram_size).view(np.int64)
        width = 1
        while width < ngrams_per_window:
            shift = min(width, ngrams_per_window - width)
            rolling_min = np.minimum(rolling_min[:-shift], rolling_min[shift:])
            width = width + shift

        n_windows = np.maximum(words.lengths - min_words + 1, 0)
        positions = concat_ranges(words.starts, n_windows)
        start = concat_ranges(0, n_windows)
        anchors = rolling_min[positions]
        is_run_start = run_starts(anchors) | (start % WINDOWS_PER_BLOCK == 0)
        anchor_recurs = (
            hashes[positions + ngrams_per_window - 1] == anchors
        ) & ~is_run_start
        run_offsets = np.flatnonzero(is_run_start)
        return cls(
            row=np.searchsorted(words.offsets, positions[run_offsets], "right") - 1,
            start=start[run_offsets],
            n_windows=np.diff(run_offsets, append=len(positions)),
            anchor=anchors[run_offsets],
            recurs=np.logical_or.reduceat(anchor_recurs, run_offsets),
        )


def _extract_anchors(
    min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        runs = _AnchorRuns.of(WordSpans.of(batch["text"]).hashes(), min_words)
        doc_keys = {name: batch[name].take(runs.row) for name in DOC_KEY_COLUMNS}
        block = (runs.start // WINDOWS_PER_BLOCK).astype(np.int32)
        yield pa.record_batch(
            dict(doc_keys, anchor=runs.anchor, block=block, recurs=runs.recurs)
        )


def _build_passage_batch(
    source: pa.RecordBatch, rows: np.ndarray, **columns
) -> pa.RecordBatch:
    """Build passages for the documents at ``rows``. A null ``route`` marks a resolved span."""
    doc_keys = {name: source[name].take(rows) for name in DOC_KEY_COLUMNS}
    defaults = dict.fromkeys(
        ("start", "n_words", "route", "n_salts"), pa.nulls(len(rows), "int64")
    )
    return pa.record_batch(
        {**doc_keys, **defaults, "words": pa.nulls(len(rows), "binary"), **columns}
    )


def _extract_passages(
    min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge adjacent anchor runs with the same routing key into passages."""
    for batch in split_batches(batches):
        words = WordSpans.of(batch["text"]).hashes()
        runs = _AnchorRuns.of(words, min_words)
        routes = batch["routes"].flatten()
        route_indices = pc.index_in(runs.anchor, routes.field("anchor"))
        run_indices = np.flatnonzero(route_indices.is_valid())
        matched_routes = routes.take(route_indices.drop_null())
        route = matched_routes.field("route").to_numpy()
        n_salts = matched_routes.field("n_salts").to_numpy()

        is_after_gap = run_starts(run_indices - np.arange(len(run_indices)))
        is_block_start = runs.start[run_indices] % WINDOWS_PER_BLOCK == 0
        boundaries = np.flatnonzero(
            is_after_gap | is_block_start | run_starts(route) | run_starts(n_salts)
        )
        rows = runs.row[run_indices[boundaries]]
        start = runs.start[run_indices[boundaries]]
        n_words = (
            np.add.reduceat(runs.n_windows[run_indices], boundaries) + min_words - 1
        )
        yield _build_passage_batch(
            batch,
            rows,
            start=start,
            n_words=n_words,
            route=route[boundaries],
            n_salts=n_salts[boundaries],
            words=words.pieces(words.starts[rows] + start, n_words).to_bytes(),
        )


def _search_shards(
    min_words: int,
    shard_words: int,
    copies_per_shard: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for shard in rebatch_by_group(batches, "shard", "words", 8 * shard_words):
        shard = shard.sort_by(
            [(name, "ascending") for name in (*DOC_KEY_COLUMNS, "start")]
        )
        words = RaggedArray.from_bytes(shard["words"], np.uint64)
        # Index only the first occurrence of each distinct passage.
        passage_ids = shard["words"].dictionary_encode().indices.to_numpy()
        unique_rows = np.unique(passage_ids, return_index=True)[1]
        match_lengths, match_positions = FMIndex(
            words.take(unique_rows), min_words
        ).matching_statistics(words)
        first_seen = concat_ranges(
            words.starts[unique_rows], words.lengths[unique_rows]
        )[match_positions]
        is_window = match_lengths == min_words
        is_duplicate = is_window & (first_seen < np.arange(len(match_lengths)))

        rows = words.owners()
        start = concat_ranges(shard["start"].to_numpy(), words.lengths)
        run_offsets = np.flatnonzero(run_starts(is_duplicate) | run_starts(rows))
        n_words = (
            np.diff(run_offsets, append=len(rows))[is_duplicate[run_offsets]]
            + min_words
            - 1
        )
        run_offsets = run_offsets[is_duplicate[run_offsets]]
        yield _build_passage_batch(
            shard, rows[run_offsets], start=start[run_offsets], n_words=n_words
        )

        n_salts = shard["n_salts"].to_numpy()[rows]
        unresolved = np.flatnonzero(is_window & ~is_duplicate & (n_salts > 1))
        routes = window_hashes(words.values, min_words).view(np.int64)
        for positions in np.array_split(
            unresolved, len(unresolved) * min_words // shard_words + 1
        ):
            n_words = np.full(len(positions), min_words)
            yield _build_passage_batch(
                shard,
                rows[positions],
                start=start[positions],
                n_words=n_words,
                route=routes[positions],
                n_salts=np.maximum(n_salts[positions] // copies_per_shard, 1),
                words=words.pieces(positions, n_words).to_bytes(),
            )


def _remove_spans(texts: pa.Array, repeated: pa.Array) -> pa.Array:
    words = WordSpans.of(texts)
    text, word_starts = words.text, words.starts
    span_starts = RaggedArray.from_lists(repeated, "start")
    span_lengths = RaggedArray.from_lists(repeated, "n_words")
    is_removed = np.zeros(len(word_starts.values), bool)
    is_removed[
        concat_ranges(
            word_starts.starts[span_starts.owners()] + span_starts.values,
            span_lengths.values,
        )
    ] = True

    # Segment each text into its leading whitespace, then each word with its trailing whitespace.
    segment_starts = np.insert(word_starts.values, word_starts.starts, text.starts)
    keep_mask = np.insert(~is_removed, word_starts.starts, True)
    deduplicated = text.where(
        np.repeat(keep_mask, np.diff(segment_starts, append=len(text.values)))
    )
    return pc.make_struct(
        pc.if_else(texts.is_valid(), deduplicated.to_bytes().view(pa.string()), None),
        word_starts.lengths,
        word_starts.sums(is_removed, np.int64),
        field_names=["text", "n_words", "n_removed"],
    )
