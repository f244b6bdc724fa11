"""Approximate top-k cosine similarity search in O(n log n).

Each pass sorts the vectors by a weighted MinHash signature, so that those sharing high-weight
features are adjacent, and partitions them into equal-sized blocks. Blocks are searched exactly, and
the results of all passes are merged. Equal block sizes keep popular features from causing skew.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamrank.operators.cosine_join import SparseVectors, top_k_matches
from roamrank.operators.kernels import top_k_neighbours_in_block
from roamrank.scaling.joins import lookup_join, repartition_for_fanout
from roamrank.scaling.ordered import with_position
from roamrank.storage.scratch import materialize

BLOCK_SIZE = 512
# Vectors are shuffled in chunks of about this many entries per row.
ENTRIES_PER_CHUNK = 5_000
SIGNATURE_LENGTH = 4


def approx_nearest_neighbours(
    vectors: SparseVectors, k: int, passes_per_doubling: float = 1.5, seed: int = 42
) -> DataFrame:
    """Find approximate nearest neighbours of every vector, with their exact ``similarity``.

    ``passes_per_doubling`` passes are added each time the block count doubles. Vectors with fewer
    than ``k`` neighbours after the block search fall back to an exact search.
    """
    candidates = _search_blocks(vectors, k, passes_per_doubling, seed)
    deduplicated = candidates.groupBy("id", "partner").agg(
        F.max("similarity").alias("similarity")
    )
    top_matches = materialize(top_k_matches(deduplicated, k, "id"))
    kth_matches = top_matches.where(F.col("rank_no") == k)
    fallback_ids = materialize(
        vectors.lengths.join(kth_matches, "id", "left_anti").select("id")
    )
    if fallback_ids.isEmpty():
        return top_matches
    exact_matches = vectors.top_partners(k, of=fallback_ids).select(top_matches.columns)
    return top_matches.join(fallback_ids, "id", "left_anti").unionByName(exact_matches)


def _search_blocks(
    vectors: SparseVectors, k: int, passes_per_doubling: float, seed: int
) -> DataFrame:
    n_vectors = max(vectors.lengths.count(), 1)
    n_blocks = math.ceil(n_vectors / BLOCK_SIZE)
    n_passes = 1 + math.ceil(passes_per_doubling * math.log2(n_blocks))
    entries = lookup_join(vectors.entries, vectors.lengths, ["id"])
    entries = lookup_join(
        entries, vectors.feature_sizes(), ["feature"], skewed_as=vectors.entries
    )
    chunk = F.expr(f"pmod(xxhash64(feature), ceil(n_entries / {ENTRIES_PER_CHUNK}))")
    entry = F.expr(
        "struct(feature, weight, weight * weight * sqrt(n_vectors) AS speed)"
    )
    packed = materialize(
        repartition_for_fanout(entries.withColumn("chunk", chunk), "id", "chunk")
        .groupBy("id", "chunk")
        .agg(F.collect_list(entry).alias("entries"))
    )
    sorted_samples = F.sort_array(
        F.flatten(F.collect_list(_weighted_minhash_features(seed)))
    )
    signatures = (
        packed.withColumn("pass_no", F.explode(F.lit(list(range(n_passes)))))
        .groupBy("pass_no", "id")
        .agg(F.slice(sorted_samples, 1, SIGNATURE_LENGTH)["mark"].alias("signature"))
    )
    block = F.expr(f"position div {math.ceil(n_vectors / n_blocks)} AS block")
    block_vectors = (
        with_position(materialize(signatures), ["signature", "id"], per=["pass_no"])
        .join(packed, "id")
        .select("pass_no", block, "id", "entries.feature", "entries.weight")
    )
    blocks = repartition_for_fanout(block_vectors, "pass_no", "block").groupBy(
        "pass_no", "block"
    )
    return blocks.applyInArrow(
        lambda rows: top_k_neighbours_in_block(rows, k),
        "id bigint, partner bigint, similarity double",
    )


def _weighted_minhash_features(seed: int) -> Column:
    """Select the ``SIGNATURE_LENGTH`` features of a chunk with the smallest exponential samples.

    All vectors in a pass use the same hash for a given feature. Its rate, ``speed``, grows with its
    weight in the vector and with the number of vectors that have it, since near neighbours tend to
    share such features.
    """
    hash_sql = f"hash({seed}, pass_no, e.feature)"
    sample_sql = f"struct(-ln(({hash_sql} + 0.5D) / {2**32} + 0.5D) / e.speed AS time, {hash_sql} AS mark)"
    sorted_samples = F.sort_array(F.expr(f"transform(entries, e -> {sample_sql})"))
    return F.slice(sorted_samples, 1, SIGNATURE_LENGTH)
