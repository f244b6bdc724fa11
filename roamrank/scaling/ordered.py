"""Order-dependent computations for groups too large for one task.

A plain window sends a whole group to one task. Here the rows are range-partitioned into ranges of
roughly equal size, regardless of group boundaries. Each range is processed independently, and the
partial results are then combined using one summary row per group and range.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roamrank.scaling.joins import null_safe_join, repartition_for_fanout
from roamrank.storage.scratch import materialize

RANGE_ID_COLUMN = "_piece"
COPIES_PER_PIECE = 100_000
# Maximum rows that one task should sort or aggregate, and the minimum that justifies a task.
MAX_ROWS_PER_PIECE = 1_000_000
MIN_ROWS_PER_PIECE = 50_000


def choose_range_count(spark: SparkSession, n_rows: int) -> int:
    """Return a range count that bounds task memory, regardless of the shuffle partition setting."""
    parallelism = min(
        n_rows / MIN_ROWS_PER_PIECE, spark.sparkContext.defaultParallelism
    )
    return math.ceil(max(parallelism, n_rows / MAX_ROWS_PER_PIECE, 1))


@dataclass(frozen=True)
class HashBuckets:
    """Hash partitioning of a table into ``n_buckets`` buckets by ``keys``.

    ``crowded`` holds the row count of each oversized bucket (too large to sort in one task).
    """

    keys: Sequence[str]
    n_buckets: int
    crowded: Mapping[int, int] = field(default_factory=dict)

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], n_buckets: int) -> HashBuckets:
        counts_df = df.groupBy(_hash_partition_id(keys, n_buckets)).count()
        oversized_df = counts_df.where(F.col("count") > MAX_ROWS_PER_PIECE)
        return cls(keys, n_buckets, dict(oversized_df.collect()))

    def is_crowded(self) -> Column:
        return _hash_partition_id(self.keys, self.n_buckets).isin(*self.crowded)

    def deal(self, df: DataFrame) -> DataFrame:
        """Filter out oversized buckets and repartition the rest, one bucket per partition."""
        return df.where(~self.is_crowded()).repartition(self.n_buckets, *self.keys)


def _hash_partition_id(keys: Sequence[str], n_buckets: int) -> Column:
    """Return the partition ID that ``repartition`` assigns to a row."""
    return F.pmod(F.hash(*keys), F.lit(n_buckets))


def _with_range_id(
    df: DataFrame, per: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Range-partition by ``per`` and ``order``, and add the range ID.

    Tied rows share a range, so callers should aggregate ties first.
    """
    return df.repartitionByRange(*per, *order).withColumn(
        RANGE_ID_COLUMN, F.spark_partition_id()
    )


def _preceding_ranges_sum(column: str, per: Sequence[str]) -> Column:
    return F.sum(column).over(
        Window.partitionBy(*per).orderBy(RANGE_ID_COLUMN)
    ) - F.col(column)


def with_position(
    df: DataFrame, order: Sequence[Column | str], per: Sequence[str] = ()
) -> DataFrame:
    """Add ``position``, a consecutive 0-based row number within each group, sorted by ``order``."""
    ranged_df = materialize(
        _with_range_id(df, per, order)
        .sortWithinPartitions(*per, *order)
        .withColumn("_serial", F.monotonically_increasing_id())
    )
    offsets_df = (
        ranged_df.groupBy(*per, RANGE_ID_COLUMN)
        .agg(F.count("*").alias("_rows"), F.min("_serial").alias("_first"))
        .select(
            *per,
            RANGE_ID_COLUMN,
            (_preceding_ranges_sum("_rows", per) - F.col("_first")).alias("_shift"),
        )
    )
    position = (F.col("_serial") + F.col("_shift")).alias("position")
    return null_safe_join(ranged_df, offsets_df, [*per, RANGE_ID_COLUMN]).select(
        *df.columns, position
    )


def with_running_totals(
    df: DataFrame,
    totals: Mapping[str, str],
    order: Sequence[Column | str],
    per: Sequence[str] = (),
    buckets: HashBuckets | None = None,
) -> DataFrame:
    """Add running totals within each group, up to and including the current row.

    ``totals`` maps each output column to the column to sum. The result has one range of bounded
    size per partition.

    Range partitioning takes several passes. If most groups are small, pass ``buckets`` keyed on
    some or all of ``per``: only oversized buckets are then range-partitioned, and the rest take
    one pass. In that case ties need not be aggregated first and are summed in arbitrary order.
    """
    if buckets is None:
        return _compute_running_totals_by_range(df, totals, order, per, df.count())
    running_sums = {
        name: _running_sum(column, per, order) for name, column in totals.items()
    }
    bucket_totals_df = buckets.deal(df).withColumns(running_sums)
    if not buckets.crowded:
        return bucket_totals_df
    # Use a row ID as a tiebreaker so that tied rows can be split across ranges.
    row_id = F.monotonically_increasing_id()
    oversized_df = materialize(
        df.where(buckets.is_crowded()).withColumn("_serial", row_id)
    )
    n_rows = sum(buckets.crowded.values())
    range_totals_df = _compute_running_totals_by_range(
        oversized_df, totals, [*order, "_serial"], per, n_rows
    )
    return bucket_totals_df.unionByName(range_totals_df.drop("_serial"))


def _running_sum(
    column: str, per: Sequence[str], order: Sequence[Column | str]
) -> Column:
    window = Window.partitionBy(*per).orderBy(*order)
    return F.sum(column).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _compute_running_totals_by_range(
    df: DataFrame,
    totals: Mapping[str, str],
    order: Sequence[Column | str],
    per: Sequence[str],
    n_rows: int,
) -> DataFrame:
    n_ranges = choose_range_count(df.sparkSession, n_rows)
    partitioned_df = df.repartitionByRange(n_ranges, *per, *order)
    ranged_df = materialize(
        partitioned_df.withColumn(RANGE_ID_COLUMN, F.spark_partition_id())
    )
    # Only a range's first group can have a nonzero offset, so at most one row per range is
    # broadcast.
    offsets_df = (
        ranged_df.groupBy(*per, RANGE_ID_COLUMN)
        .agg(*[F.sum(column).alias(name) for name, column in totals.items()])
        .select(
            *per,
            RANGE_ID_COLUMN,
            *[_preceding_ranges_sum(name, per).alias(name) for name in totals],
        )
        .where(" OR ".join(f"`{name}` != 0" for name in totals))
    )
    running_sums = {
        name: F.coalesce(name, F.lit(0))
        + _running_sum(column, [*per, RANGE_ID_COLUMN], order)
        for name, column in totals.items()
    }
    joined_df = null_safe_join(
        ranged_df, F.broadcast(offsets_df), [*per, RANGE_ID_COLUMN], "left"
    )
    # Hash partitioning on the range ID would give some tasks several ranges and others none.
    return (
        joined_df.repartitionById(n_ranges, RANGE_ID_COLUMN)
        .withColumns(running_sums)
        .drop(RANGE_ID_COLUMN)
    )


def explode_sequence(df: DataFrame, stop: Column, name: str) -> DataFrame:
    """Repeat each row with ``name`` from 1 through ``stop``, splitting long runs across tasks."""
    chunk_starts = F.sequence(F.lit(1), stop, F.lit(COPIES_PER_PIECE))
    chunk_values = F.sequence(
        F.col(name), F.least(stop, F.col(name) + (COPIES_PER_PIECE - 1))
    )
    chunks_df = df.where(stop >= 1).withColumn(name, F.explode(chunk_starts))
    return repartition_for_fanout(chunks_df, *chunks_df.columns).withColumn(
        name, F.explode(chunk_values)
    )


def compute_exact_median(
    counts_df: DataFrame, value: str, per: Sequence[str] = ()
) -> DataFrame:
    """Compute each group's ``median`` from one row per distinct ``value`` with its ``count``.

    For an even count it is the mean of the two middle values. Null values are ignored. Only the
    ranges that contain a middle value are sorted.
    """
    ranged_df = materialize(
        _with_range_id(counts_df.where(F.col(value).isNotNull()), per, [value])
    )
    total = F.sum("_rows").over(Window.partitionBy(*per))

    def contains_midpoint(n_preceding: Column, n_rows: Column) -> Column:
        return (2 * n_preceding <= F.col("_total")) & (
            2 * (n_preceding + n_rows) >= F.col("_total")
        )

    median_ranges_df = (
        ranged_df.groupBy(*per, RANGE_ID_COLUMN)
        .agg(F.sum("count").alias("_rows"))
        .withColumns({"_before": _preceding_ranges_sum("_rows", per), "_total": total})
        .where(contains_midpoint(F.col("_before"), F.col("_rows")))
    )
    running_count = F.sum("count").over(
        Window.partitionBy(*per, RANGE_ID_COLUMN).orderBy(value)
    )
    return (
        null_safe_join(ranged_df, median_ranges_df, [*per, RANGE_ID_COLUMN])
        .withColumn("_before", F.col("_before") + running_count - F.col("count"))
        .where(contains_midpoint(F.col("_before"), F.col("count")))
        .groupBy(*per)
        .agg(F.avg(value).alias("median"))
    )


def compute_running_extremes(
    df: DataFrame, per: Sequence[str], order: str, gain: str, loss: str
) -> DataFrame:
    """Compute each group's ``gain`` and ``loss`` totals and its min and max running balance.

    ``df`` must have one row per group and ``order`` value. The balance starts at 0, so ``lowest``
    is never above 0 and ``highest`` is never below 0.
    """
    net = F.col(gain) - F.col(loss)
    totals = [F.sum(gain).alias(gain), F.sum(loss).alias(loss)]
    return (
        _with_range_id(df, per, [order])
        .withColumn(
            "_balance",
            F.sum(net).over(Window.partitionBy(*per, RANGE_ID_COLUMN).orderBy(order)),
        )
        .groupBy(*per, RANGE_ID_COLUMN)
        .agg(*totals, F.min("_balance").alias("_low"), F.max("_balance").alias("_high"))
        .withColumn("_net", net)
        .withColumn("_opening", _preceding_ranges_sum("_net", per))
        .groupBy(*per)
        .agg(
            *totals,
            F.least(F.min(F.col("_opening") + F.col("_low")), F.lit(0)).alias("lowest"),
            F.greatest(F.max(F.col("_opening") + F.col("_high")), F.lit(0)).alias(
                "highest"
            ),
        )
    )


def with_previous_row(
    df: DataFrame, per: Sequence[str], order: Sequence[Column | str], keep: Column
) -> DataFrame:
    """Add the previous row in each group as the struct ``previous``, then filter by ``keep``.

    ``order`` must have no ties within a group.
    """
    row = F.struct(*df.columns)
    window = Window.partitionBy(*per, RANGE_ID_COLUMN).orderBy(*order)
    is_boundary = F.col("previous").isNull() | F.col("_is_last")
    # Move each range's first and last rows per group to range -1 to lag across range boundaries.
    return (
        _with_range_id(df, per, order)
        .withColumns(
            {
                "previous": F.lag(row).over(window),
                "_is_last": F.lead(RANGE_ID_COLUMN).over(window).isNull(),
            }
        )
        .where(is_boundary | keep)
        .withColumn(
            RANGE_ID_COLUMN, F.when(is_boundary, -1).otherwise(F.col(RANGE_ID_COLUMN))
        )
        .withColumn("previous", F.coalesce("previous", F.lag(row).over(window)))
        .where(keep)
        .drop(RANGE_ID_COLUMN, "_is_last")
    )
