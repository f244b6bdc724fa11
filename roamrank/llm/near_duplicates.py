"""Near-duplicate detection using an exact Jaccard join of word shingles and connected components.

1. Documents with identical shingle sets are deduplicated before the join.
2. Prefix filtering: two similar sets share one of their rarest shingles (Bayardo, Ma and Srikant,
   2007). Frequencies come from a fixed-size count sketch of the whole corpus. Estimation errors
   increase runtime but never cause a missed match.
3. Blocking: sets that share a rare shingle go to the block keyed by their minimum set key, so each
   set goes to a few blocks rather than one per shingle. A pair is counted only in the first block
   that contains both sets. Prefixes are extended so that similar sets share several shingles (Wang,
   Li and Feng, 2012), which lets a set skip blocks that it matches only on an incidental phrase.
4. Blocks are split into slices of bounded size. A tile joins two slices, or self-joins one, using
   :mod:`~roamrank.llm.signature_trees`. It returns one row per linked set, never the pairs.
5. Counting all links requires comparing every pair of slices in a block. Finding only the components
   is cheaper: each slice is compared with the first, and then only sets outside the block's largest
   component are compared with all others. A large group of near duplicates then has linear cost.

Shingles are compared by their 63-bit hashes, and sets by 128-bit sums of those hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roamrank.llm.corpus import (
    DOC_KEY_COLUMNS,
    NULL_ID_SENTINEL,
    doc_key_columns,
    row_struct,
    workspace,
)
from roamrank.llm.ragged import RaggedArray, split_batches, rebatch_by_group, run_starts
from roamrank.llm.signature_trees import find_similar_pairs
from roamrank.llm.words import SHINGLE_WORDS, mix64, shingle_sets
from roamrank.scaling.components import connected_components
from roamrank.scaling.joins import lookup_join, repartition_for_fanout
from roamrank.storage.scratch import materialize

JACCARD_THRESHOLD = 0.75
# Count sketch dimensions as (rows, cells per row). Each row is aggregated separately.
SKETCH_SHAPE = (256, 2**14)
# Shingles per side of a tile. Each set adds a fixed overhead, which also bounds the number of sets.
SLICE_SHINGLES = 500_000
SET_OVERHEAD = 400
# A set may skip one prefix shingle per this many shingles of required overlap.
OVERLAP_PER_SPARE = 48

_SET_KEY_COLUMNS = ["set_key", "set_check"]
_TILE_KEY_COLUMNS = ["block", "low_slice", "high_slice"]
_SKETCH_SCHEMA = "row int, cells binary"
_PROFILE_SCHEMA = (
    "doc_id long, doc_order long, doc_key long, set_key long, set_check long, n_shingles long,"
    " rarest array<long>"
)
_LINK_SCHEMA = (
    "doc_order long, doc_key long, root_order long, root_key long, n_links long"
)


def similarity_classes(
    docs: DataFrame,
    threshold: float = JACCARD_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    count_links: bool = True,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and optionally ``n_links`` for each row.

    Two rows are linked if the Jaccard similarity of their shingle sets is at least ``threshold``,
    ignoring ASCII case. ``component_id`` is the lowest id in the connected component, or null if
    all its ids are null. A text shorter than a shingle counts as one shingle. A text that is null
    or has no words has no shingles and no links. Duplicate rows are treated like any other copies.
    """
    component_id = F.nullif(
        F.col("component.doc_order"), F.lit(NULL_ID_SENTINEL)
    ).alias("component_id")
    components = _find_duplicate_components(docs, threshold, shingle_words, count_links)
    return components.select(
        "doc_id", "n_shingles", component_id, *["n_links"] * count_links
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = JACCARD_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Keep one copy of the first document in each of the :func:`similarity_classes`, with all columns."""
    components = _find_duplicate_components(
        docs, threshold, shingle_words, count_links=False
    )
    canonical_keys = components.where(
        F.struct(*DOC_KEY_COLUMNS) == F.col("component")
    ).select(*DOC_KEY_COLUMNS)
    rows = docs.select(*doc_key_columns(), row_struct()).dropDuplicates(DOC_KEY_COLUMNS)
    return rows.join(canonical_keys, DOC_KEY_COLUMNS, "left_semi").select("row.*")


def _find_duplicate_components(
    docs: DataFrame, threshold: float, shingle_words: int, count_links: bool
) -> DataFrame:
    """Return each row's key and, as ``component``, the key of its component's first document."""
    ratio = Fraction(threshold).limit_denominator(10_000)
    if not 0 < ratio <= 1 or shingle_words < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and shingles need a word"
        )
    texts = docs.select(F.col("doc_id").cast("long"), *doc_key_columns(), "text")
    with workspace(docs.sparkSession) as persist_result:
        profile_sets = partial(
            _profile_shingle_sets,
            ratio,
            shingle_words,
            _broadcast_frequency_sketch(texts, shingle_words),
        )
        profiles = materialize(texts.mapInArrow(profile_sets, _PROFILE_SCHEMA))
        distinct_sets = materialize(
            profiles.where("n_shingles > 0")
            .groupBy(*_SET_KEY_COLUMNS, "n_shingles")
            .agg(
                F.min(F.struct(*DOC_KEY_COLUMNS)).alias("node"),
                F.count("*").alias("copies"),
            )
        )
        members = _assign_blocks(profiles, distinct_sets, ratio)
        join_blocks = partial(_join_blocks, texts, ratio, shingle_words)
        edges = join_blocks(members.withColumn("meets_all", F.lit(count_links)))
        components = connected_components(edges.select("node", "root"))
        if (
            not count_links
            and not (
                unresolved := _filter_unresolved_blocks(members, components)
            ).isEmpty()
        ):
            extra_edges = join_blocks(unresolved).select("node", "root")
            components = connected_components(components.union(extra_edges))

        degrees = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        set_components = materialize(
            distinct_sets.join(components, "node", "left")
            .join(degrees, "node", "left")
            .selectExpr(
                *_SET_KEY_COLUMNS,
                "coalesce(component, node) AS component",
                "coalesce(n_links, 0) + copies - 1 AS n_links",
            )
        )
        return persist_result(
            lookup_join(
                profiles.drop("rarest"), set_components, _SET_KEY_COLUMNS, "left"
            ).selectExpr(
                "doc_id",
                *DOC_KEY_COLUMNS,
                "n_shingles",
                "coalesce(component, struct(doc_order, doc_key)) AS component",
                "coalesce(n_links, 0) AS n_links",
            )
        )


def _broadcast_frequency_sketch(texts: DataFrame, shingle_words: int) -> Broadcast:
    """Broadcast a shingle count sketch holding each cell's log2-scaled excess over the median."""
    count_shingles = partial(_count_shingles, shingle_words)
    partial_counts = texts.select("text").mapInArrow(count_shingles, _SKETCH_SCHEMA)
    quantized = repartition_for_fanout(partial_counts, "row").mapInArrow(
        _quantize_counts, _SKETCH_SCHEMA
    )
    sketch = np.zeros(SKETCH_SHAPE, np.uint8)
    for row, cells in quantized.collect():
        sketch[row] = np.frombuffer(cells, np.uint8)
    return texts.sparkSession.sparkContext.broadcast(sketch.ravel())


def _serialize_sketch_rows(rows: dict[int, np.ndarray], kind: type) -> pa.RecordBatch:
    serialized = pa.array(
        [cells.astype(kind).tobytes() for cells in rows.values()], pa.binary()
    )
    return pa.record_batch(
        {"row": pa.array(list(rows), pa.int32()), "cells": serialized}
    )


def _count_shingles(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(SKETCH_SHAPE, np.uint32)
    for batch in split_batches(batches):
        cell_indices = shingle_sets(batch["text"], size).values & (counts.size - 1)
        np.add.at(counts.ravel(), cell_indices, np.uint32(1))
    yield _serialize_sketch_rows(
        {row: cells for row, cells in enumerate(counts) if cells.any()}, np.uint32
    )


def _quantize_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for row, cells in zip(batch["row"].to_pylist(), batch["cells"].to_pylist()):
            totals[row] = totals.get(row, np.int64(0)) + np.frombuffer(cells, np.uint32)
    for row, counts in totals.items():
        median = np.median(counts)
        excess = np.maximum(counts - median, 0) / (4 + 3 * np.sqrt(median))
        yield _serialize_sketch_rows({row: np.log2(1 + excess)}, np.uint8)


def _profile_shingle_sets(
    threshold: Fraction,
    size: int,
    commonness: Broadcast,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute each shingle set's hash key and its prefix of rarest shingles.

    The prefixes of two similar sets share more shingles than the two sets may skip combined.
    """
    for batch in split_batches(batches):
        sets = shingle_sets(batch["text"], size)
        keys = sets.sums(sets.values)
        checksums = sets.sums(mix64(sets.values.view(np.uint64))).view(np.int64)
        frequency_levels = commonness.value[sets.values & (len(commonness.value) - 1)]
        order = np.argsort(sets.owners() << 8 | frequency_levels, kind="stable")
        min_overlap = -(-threshold.numerator * sets.lengths // threshold.denominator)
        prefix_slack = (
            min_overlap // OVERLAP_PER_SPARE + sets.lengths // OVERLAP_PER_SPARE
        )
        # Emit a prefix only for the first occurrence of each distinct set in the batch.
        prefix_lengths = np.zeros(len(sets), np.int64)
        first_indices = np.unique(
            np.column_stack([keys, checksums]), axis=0, return_index=True
        )[1]
        prefix_lengths[first_indices] = (sets.lengths - min_overlap + prefix_slack + 1)[
            first_indices
        ]
        yield pa.record_batch(
            {
                **{name: batch[name] for name in ("doc_id", *DOC_KEY_COLUMNS)},
                "set_key": keys,
                "set_check": checksums,
                "n_shingles": sets.lengths,
                "rarest": RaggedArray(sets.values[order], sets.offsets)
                .heads(prefix_lengths)
                .to_lists(),
            }
        )


def _assign_blocks(
    profiles: DataFrame, distinct_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return one row per set and ``block``, omitting blocks that its prefix slack lets it skip."""
    postings = profiles.select("set_key", F.explode("rarest").alias("shingle"))
    shared_shingles = materialize(
        postings.groupBy("shingle")
        .agg(F.min("set_key").alias("block"), F.max("set_key").alias("last"))
        .where("block != last")
        .drop("last")
    )
    cumulative_shingles = F.sum("n").over(
        Window.partitionBy(*_SET_KEY_COLUMNS).orderBy("n", "block")
    )
    max_skipped = f"{threshold.numerator} * n_shingles div {threshold.denominator * OVERLAP_PER_SPARE}"
    return materialize(
        lookup_join(postings, shared_shingles, ["shingle"])
        .groupBy("set_key", "block")
        .agg(F.count_distinct("shingle").alias("n"))
        .join(distinct_sets, "set_key")
        .withColumn("disregarded", cumulative_shingles)
        .where(f"disregarded > {max_skipped}")
        .select("block", "node", "n_shingles", "copies")
    )


def _count_slices(counts: Column) -> Column:
    """Build an aggregate counting the slices needed for members matching the ``counts`` predicate."""
    total_cost = F.sum(F.when(counts, F.col("n_shingles") + SET_OVERHEAD))
    return F.least(F.ceil(total_cost / SLICE_SHINGLES), F.count_if(counts))


def _filter_unresolved_blocks(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of blocks that have multiple components and uncompared slice pairs."""
    slice_counts = members.groupBy("block").agg(_count_slices(F.lit(True)).alias("n"))
    labelled_members = materialize(
        lookup_join(members, slice_counts.where("n > 2").drop("n"), ["block"])
        .join(components, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    unresolved_blocks = (
        labelled_members.groupBy("block", "component")
        .count()
        .groupBy("block")
        .agg(
            F.max(F.struct("count", "component")).alias("largest"),
            F.count("*").alias("n"),
        )
        .where("n > 1")
    )
    outside_largest = (F.col("component") != F.col("largest.component")).alias(
        "meets_all"
    )
    return materialize(
        lookup_join(labelled_members, unresolved_blocks, ["block"]).select(
            *members.columns, outside_largest
        )
    )


def _join_blocks(
    texts: DataFrame, threshold: Fraction, size: int, members: DataFrame
) -> DataFrame:
    """Return ``node``, ``n_links`` and a connected ``root`` for each linked set in each tile.

    Slices of members flagged ``meets_all`` come first in a block. Those slices, and always slice 0,
    are compared with every slice. The rest are compared only with those and with themselves.
    """
    compare_all = F.col("meets_all")
    slice_counts = _count_slices(compare_all).alias("n_first"), _count_slices(
        ~compare_all
    ).alias("n_later")
    slice_id = "if(meets_all, pmod(node.doc_key, n_first), n_first + pmod(node.doc_key, n_later))"
    n_compared = f"if({slice_id} < greatest(n_first, 1), n_first + n_later, greatest(n_first, 1))"
    blocks = (
        members.groupBy("block")
        .agg(*slice_counts, F.count("*").alias("n"))
        .where("n > 1")
    )
    slice_assignments = materialize(
        lookup_join(members, materialize(blocks), ["block"])
        .groupBy("node", "copies")
        .agg(
            F.expr(
                f"collect_list(struct(block, {slice_id} AS slice, {n_compared} AS n_met)) AS blocks"
            )
        )
        .select("node.*", "copies", "blocks")
    )
    tile_rows = (
        texts.drop("doc_id")
        .dropDuplicates(DOC_KEY_COLUMNS)
        .join(slice_assignments, DOC_KEY_COLUMNS)
        .select("*", F.inline("blocks"))
        .selectExpr(
            "*", "explode(array_union(sequence(0, n_met - 1), array(slice))) AS met"
        )
        .selectExpr(
            *DOC_KEY_COLUMNS,
            "text",
            "copies",
            "filter(blocks.block, other -> other < block) AS earlier_blocks",
            "block",
            "slice",
            "least(slice, met) AS low_slice",
            "greatest(slice, met) AS high_slice",
        )
        .withColumn("tile", F.xxhash64(*_TILE_KEY_COLUMNS))
    )
    tiles = repartition_for_fanout(tile_rows, "tile").sortWithinPartitions(
        "tile", *_TILE_KEY_COLUMNS, *DOC_KEY_COLUMNS
    )
    return materialize(
        tiles.mapInArrow(
            partial(_join_tiles, threshold, size), _LINK_SCHEMA
        ).selectExpr(
            "struct(doc_order, doc_key) AS node",
            "struct(root_order AS doc_order, root_key AS doc_key) AS root",
            "n_links",
        )
    )


def _join_tiles(
    threshold: Fraction, size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run the similarity join per tile, yielding each linked set's link count and component root."""
    for batch in rebatch_by_group(batches, "tile", "text"):
        sets = shingle_sets(batch["text"], size)
        earlier_blocks = RaggedArray.from_lists(batch["earlier_blocks"])
        block, low_slice, high_slice, slice_id, copies = (
            batch[c].to_numpy() for c in (*_TILE_KEY_COLUMNS, "slice", "copies")
        )
        roots, n_links = np.arange(len(batch)), np.zeros(len(batch), np.int64)
        tile_starts = np.flatnonzero(
            run_starts(block) | run_starts(low_slice) | run_starts(high_slice)
        )
        for start, end in pairwise([*tile_starts.tolist(), len(batch)]):
            is_left = (
                None
                if low_slice[start] == high_slice[start]
                else slice_id[start:end] == low_slice[start]
            )
            tile = sets.between(start, end), earlier_blocks.between(start, end)
            a, b = find_similar_pairs(*tile, threshold, is_left)
            np.add.at(n_links, start + a, copies[start + b])
            np.add.at(n_links, start + b, copies[start + a])
            roots[start:end] = start + _label_connected_components(end - start, a, b)
        linked_rows = np.flatnonzero(n_links)
        node_keys, root_keys = (
            batch.select(DOC_KEY_COLUMNS).take(indices)
            for indices in (linked_rows, roots[linked_rows])
        )
        columns = [*node_keys.columns, *root_keys.columns, n_links[linked_rows]]
        yield pa.record_batch(
            columns, names=[*DOC_KEY_COLUMNS, "root_order", "root_key", "n_links"]
        )


def _label_connected_components(
    n_nodes: int, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Label each node of a tile with the lowest index in its component, given edges ``(a, b)``."""
    root = np.arange(n_nodes)
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
        unmerged = root[a] != root[b]
        a, b = root[a[unmerged]], root[b[unmerged]]
    return root
