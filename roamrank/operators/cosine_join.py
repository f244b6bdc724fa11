"""Exact top-k cosine similarity join over sparse vectors, with bounded task sizes.

The cost is one product per pair of vectors and shared feature, which is superlinear in the input.
To keep the shuffle from growing with it, whole vectors are packed into blocks that are stored once.
Each task holds one block, streams a band of the other blocks, and emits only each vector's top k.

Vectors too large for a block are multiplied in tiles instead. The rows of the similarity matrix are
partitioned by cumulative cost into equal tiles, each of which receives the posting lists that it
needs. A row too expensive for one tile is split across several by feature; those tiles emit
partial sums for Spark to aggregate.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from roamrank.functions.numbers import to_fixed_point
from roamrank.operators.kernels import (
    answer_block,
    top_k_feature_matches,
    pack_block,
    top_of_block,
    top_k_neighbours_in_tile,
)
from roamrank.scaling.joins import lookup_join, tiled_join
from roamrank.scaling.ordered import with_running_totals
from roamrank.scaling.ranking import top_k
from roamrank.storage.scratch import materialize

# Maximum entries (20 bytes each) in an average block, and in any single vector within a block.
MAX_BLOCK_ENTRIES = 1_000_000
MIN_BLOCK_ENTRIES = 20_000
# Maximum number of blocks read by a single task.
BLOCKS_PER_BAND = 64
# Work is measured in products of two entries. Each needs at most one 24-byte posting, so a tile,
# which can exceed its budget by 50%, stays under about 150 MB.
MAX_TILE_WORK = 4_000_000
MIN_TILE_WORK = 200_000
POSTINGS_PER_CHUNK = 20_000
# Maximum number of copies of one chunk emitted by a single task.
COPIES_PER_TASK = 1_000

MATCH_SCHEMA = "id bigint, partner bigint, n_shared bigint, similarity double"
FEATURE_MATCH_SCHEMA = (
    "id bigint, feature bigint, partner bigint, value double, similarity double"
)


def top_k_matches(matches: DataFrame, k: int, *per: str) -> DataFrame:
    """Return the top ``k`` matches per group, breaking six-decimal ties by lowest partner id."""
    clamped = matches.withColumn("similarity", F.least("similarity", F.lit(1.0)))
    return top_k(clamped, [to_fixed_point("similarity").desc(), "partner"], k, per)


@dataclass(frozen=True)
class SparseVectors:
    """Sparse vectors with integer ids and features, and positive values.

    ``entries`` has ``id, feature, value`` and ``weight``, the L2-normalized value. ``lengths``
    has each ``id`` with its ``n_entries``.
    """

    entries: DataFrame
    lengths: DataFrame

    @classmethod
    def of(
        cls, df: DataFrame, id_col: str, feature: str, value: str, more_than: int = 0
    ) -> SparseVectors:
        """Build the vectors with over ``more_than`` entries from one row per id and feature."""
        raw = materialize(
            df.select(id_col, feature, value).toDF("id", "feature", "value")
        )
        lengths = materialize(
            raw.groupBy("id")
            .agg(
                F.count("*").alias("n_entries"),
                F.expr("sqrt(sum(value * value)) AS norm"),
            )
            .where(F.col("n_entries") > more_than)
        )
        entries = lookup_join(raw, lengths, ["id"]).selectExpr(
            "bigint(id) AS id",
            "bigint(feature) AS feature",
            "value",
            "value / norm AS weight",
        )
        return cls(materialize(entries), lengths.drop("norm"))

    def feature_sizes(self) -> DataFrame:
        """Return each ``feature`` with ``n_vectors``, the length of its posting list."""
        return materialize(
            self.entries.groupBy("feature").agg(F.count("*").alias("n_vectors"))
        )

    def top_partners(self, k: int, of: DataFrame | None = None) -> DataFrame:
        """Find the ``k`` nearest neighbours of every vector, or of the distinct ids in ``of``."""
        own = (
            self.entries
            if of is None
            else lookup_join(self.entries, of, ["id"], "left_semi")
        )
        return self._search(
            own, k, ["id"], MATCH_SCHEMA, top_of_block, _find_neighbours_tiled
        )

    def top_partners_with_feature(self, requests: DataFrame, k: int) -> DataFrame:
        """For each distinct (id, feature) request, find the top ``k`` neighbours with the feature.

        ``value`` is the neighbour's value for that feature.
        """
        request_entries = requests.toDF("id", "feature").selectExpr(
            "*", "0D AS value", "0D AS weight"
        )
        query_ids = materialize(request_entries.select("id").distinct())
        query_entries = materialize(
            lookup_join(self.entries, query_ids, ["id"], "left_semi")
        )
        own = query_entries.unionByName(request_entries)
        per = ["id", "feature"]
        return self._search(
            own, k, per, FEATURE_MATCH_SCHEMA, answer_block, _find_feature_matches_tiled
        )

    def _search(
        self,
        own: DataFrame,
        k: int,
        per: list[str],
        schema: str,
        kernel: Callable,
        tiled_search: Callable,
    ) -> DataFrame:
        """Find the top ``k`` matches for the query entries in ``own``.

        Uses ``kernel`` for packed blocks and ``tiled_search`` for oversized vectors.
        """
        candidates = _Blocks.of(self.entries)
        queries = candidates if own is self.entries else _Blocks.of(own)
        matches = queries.paired_with(candidates).applyInArrow(
            lambda task: kernel(task, k), schema
        )
        tiled_results = []
        if queries.too_long is not None:
            tiled_results.append(tiled_search(self, queries.too_long, k))
        if candidates.too_long is not None:
            tiled_results.append(
                tiled_search(
                    replace(self, entries=candidates.too_long), queries.fitting, k
                )
            )
        for result in tiled_results:
            matches = matches.unionByName(
                top_k_matches(result, k, *per).drop("rank_no")
            )
        return top_k_matches(
            matches.repartition(queries.n_blocks * candidates.n_bands, *per), k, *per
        )


def _find_neighbours_tiled(
    partners: SparseVectors, own: DataFrame, k: int
) -> DataFrame:
    tiling = _Tiling.plan(partners, own)
    matches = tiling.tiles().applyInArrow(
        lambda tile: top_k_neighbours_in_tile(tile, k), MATCH_SCHEMA
    )
    if not tiling.has_split_rows:
        return matches
    return matches.groupBy("id", "partner").agg(
        F.sum("n_shared").alias("n_shared"), F.sum("similarity").alias("similarity")
    )


def _find_feature_matches_tiled(
    partners: SparseVectors, own: DataFrame, k: int
) -> DataFrame:
    tiling = _Tiling.plan(partners, own)
    matches = tiling.tiles().applyInArrow(
        lambda tile: top_k_feature_matches(tile, k), FEATURE_MATCH_SCHEMA
    )
    if not tiling.has_split_rows:
        return matches
    matches = materialize(matches)
    similarities = (
        matches.where(F.col("feature").isNull())
        .groupBy("id", "partner")
        .agg(F.sum("similarity").alias("similarity"))
    )
    requests = own.where("weight = 0").select("id", "feature")
    split_requests = lookup_join(requests, tiling.split_ids(), ["id"])
    postings = partners.entries.selectExpr("feature", "id AS partner", "value")
    candidates = tiled_join(split_requests, postings, ["feature"])
    split_matches = lookup_join(
        candidates, materialize(similarities), ["id", "partner"]
    )
    return matches.where(F.col("feature").isNotNull()).unionByName(split_matches)


@dataclass(frozen=True)
class _Blocks:
    """Vectors hash-partitioned into blocks, with one ``packed`` row per block.

    ``fitting`` holds the entries that were packed, and ``too_long`` those of any oversized vectors.
    """

    packed: DataFrame
    n_blocks: int
    fitting: DataFrame
    too_long: DataFrame | None

    @classmethod
    def of(cls, entries: DataFrame) -> _Blocks:
        lengths = entries.groupBy("id").count()
        oversized = None
        fits_in_block = F.col("count") <= MAX_BLOCK_ENTRIES
        stats = lengths.agg(
            F.sum(F.when(fits_in_block, F.col("count"))), F.count_if(~fits_in_block)
        )
        total, n_oversized = stats.first()
        if n_oversized:
            oversized_ids = F.broadcast(
                materialize(lengths.where(~fits_in_block).select("id"))
            )
            oversized = materialize(entries.join(oversized_ids, "id", "left_semi"))
            entries = entries.join(oversized_ids, "id", "left_anti")
        total = total or 1
        cores = entries.sparkSession.sparkContext.defaultParallelism
        n_blocks = math.ceil(
            max(min(total / MIN_BLOCK_ENTRIES, cores), total / MAX_BLOCK_ENTRIES)
        )
        packed = (
            entries.withColumn("block", F.expr(f"int(pmod(xxhash64(id), {n_blocks}))"))
            .repartitionById(n_blocks, "block")
            .groupBy("block")
            .applyInArrow(
                lambda block: pack_block(block), "block int, packed array<binary>"
            )
        )
        return cls(materialize(packed), n_blocks, entries, oversized)

    @property
    def n_bands(self) -> int:
        return max(2, math.ceil(self.n_blocks / BLOCKS_PER_BAND))

    def paired_with(self, candidates: _Blocks) -> GroupedData:
        """Return one group per block and band, with the ``packed`` block and ``band`` file paths.

        Tasks read those files directly from storage to avoid shuffling them.
        """
        files = sorted(candidates.packed.inputFiles())
        n_bands = candidates.n_bands
        bands = [
            F.lit(files[band_no::n_bands]).cast("array<string>")
            for band_no in range(n_bands)
        ]
        return (
            self.packed.select(
                "*", F.posexplode(F.array(*bands)).alias("band_no", "band")
            )
            .selectExpr(f"block * {n_bands} + band_no AS task", "packed", "band")
            .repartitionById(self.n_blocks * n_bands, "task")
            .groupBy("task")
        )


@dataclass(frozen=True)
class _Tiling:
    """A plan for partitioning the similarity matrix into tiles.

    ``own`` holds the query entries, and ``rows`` each matrix row's ``work`` and its running total,
    ``end``. A feature request is passed as a zero-weight query entry, unless its row ``is_split``.
    """

    postings: DataFrame
    own: DataFrame
    rows: DataFrame
    tile_work: int
    n_tiles: int
    has_split_rows: bool

    @classmethod
    def plan(cls, vectors: SparseVectors, own: DataFrame) -> _Tiling:
        sizes = vectors.feature_sizes()
        postings = materialize(
            lookup_join(vectors.entries, sizes, ["feature"])
            .groupBy(
                "feature", (F.pmod(F.xxhash64("id"), _n_chunks()) + 1).alias("chunk")
            )
            .agg(F.collect_list(F.struct("id", "weight", "value")).alias("postings"))
        )
        own = materialize(
            lookup_join(own, sizes, ["feature"], skewed_as=vectors.entries)
        )
        work = own.groupBy("id").agg(
            F.sum("n_vectors").alias("work"), F.max("weight").alias("top")
        )
        work = materialize(work.where("top > 0").drop("top"))
        total_work, max_work = work.agg(F.sum("work"), F.max("work")).fillna(1).first()
        work_per_core = math.ceil(
            total_work / own.sparkSession.sparkContext.defaultParallelism
        )
        tile_work = min(max(work_per_core, MIN_TILE_WORK), MAX_TILE_WORK)
        rows = with_running_totals(work, {"end": "work"}, ["id"])
        rows = materialize(rows.withColumn("is_split", 2 * F.col("work") > tile_work))
        return cls(
            postings,
            own,
            rows,
            tile_work,
            -(-total_work // tile_work),
            2 * max_work > tile_work,
        )

    def split_ids(self) -> DataFrame:
        return self.rows.where("is_split").select("id")

    def tiles(self) -> GroupedData:
        """Join the query entries to their ``postings`` on feature and chunk, and group by tile."""
        offset_sql = (
            "end - work + if(is_split, pmod(xxhash64(id, feature, chunk), work), 0)"
        )
        tile_queries = materialize(
            lookup_join(self.own, self.rows, ["id"])
            .where("weight > 0 OR NOT is_split")
            .withColumn("chunk", F.explode(F.sequence(F.lit(1), _n_chunks())))
            .groupBy(
                "feature",
                "chunk",
                F.expr(f"int(({offset_sql}) div {self.tile_work}) AS tile"),
            )
            .agg(F.collect_list(F.struct("id", "weight", "is_split")).alias("own"))
        )
        join_keys = ["feature", "chunk"]
        joined = lookup_join(
            tile_queries, self.postings, join_keys, rows_per_salt=COPIES_PER_TASK
        )
        return (
            joined.drop("chunk").repartitionById(self.n_tiles, "tile").groupBy("tile")
        )


def _n_chunks() -> Column:
    return F.ceil(F.col("n_vectors") / POSTINGS_PER_CHUNK)
