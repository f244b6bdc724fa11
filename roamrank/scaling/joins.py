"""Equi-joins that handle data skew, where one key holds a large share of the rows.

Adaptive query execution (AQE) splits a skewed join only when both sides come straight from a
shuffle, which is not the case when one side was just aggregated by the join key. These joins do
not depend on AQE.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

# Target rows per key for a single task in a lookup join.
ROWS_PER_SALT = 500_000
# Target rows per key, on each side, for a single task in a tiled join.
ROWS_PER_TILE = 2_000
# Cap the number of salted keys to bound their broadcast size. Any other key holds less than
# 1 / MAX_HOT_KEYS of the rows and is joined without salting.
MAX_HOT_KEYS = 10_000
MAX_SALTS = 10_000
# Rows sampled per salt bucket when detecting hot keys.
SAMPLES_PER_SALT = 100
# Target input size per task for compute-heavy stages.
REPARTITION_UNIT_BYTES = 2**20
# Maximum in-memory broadcast size, as a multiple of the session's threshold for compressed files.
BROADCAST_EXPANSION = 10
# Number of 64-bit words in the Bloom filter, which bounds its broadcast size. The filter is
# selective up to about 10 million keys; beyond that, the false positive rate rises.
FILTER_CELLS = 2**21


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``, based on file sizes for a table scan."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _get_broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def is_estimated_broadcastable(df: DataFrame) -> bool:
    """Whether the planner puts ``frame`` within ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimate_size_bytes(df) <= _get_broadcast_threshold(df)


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether both the estimated and measured sizes of ``df`` allow a broadcast.

    The estimate alone is not enough, as files can decompress to thousands of times their size.
    """
    if not is_estimated_broadcastable(df):
        return False
    size_exprs = [
        _build_size_estimate_sql(f"`{field.name}`", field.dataType)
        for field in df.schema
    ]
    # The estimated size is small, so measuring in a single task is faster than shuffling.
    ((size_bytes,),) = (
        df.coalesce(1).selectExpr(f"sum(16L + {' + '.join(size_exprs)})").collect()
    )
    return (size_bytes or 0) <= BROADCAST_EXPANSION * _get_broadcast_threshold(df)


def _build_size_estimate_sql(value: str, kind: DataType) -> str:
    """Build a SQL expression that estimates the in-memory size of ``value`` in bytes."""
    if isinstance(kind, (StringType, BinaryType)):
        return f"8 + coalesce(octet_length({value}), 0)"
    if isinstance(kind, StructType):
        return " + ".join(
            _build_size_estimate_sql(f"{value}.`{field.name}`", field.dataType)
            for field in kind
        )
    if isinstance(kind, MapType):
        entry_type = StructType().add("key", kind.keyType).add("value", kind.valueType)
        return _build_size_estimate_sql(f"map_entries({value})", ArrayType(entry_type))
    if isinstance(kind, ArrayType):
        merge_sql = f"(total, item) -> total + {_build_size_estimate_sql('item', kind.elementType)}"
        return f"coalesce(aggregate({value}, 16L, {merge_sql}), 8)"
    return "8"


def repartition_for_fanout(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` for a stage whose workload is far larger than its input.

    An explicit partition count prevents AQE from coalescing the stage into too few tasks.
    """
    return df.repartition(_choose_partition_count(df), *keys)


def _choose_partition_count(df: DataFrame) -> int:
    spark = df.sparkSession
    target_partitions = max(
        spark.sparkContext.defaultParallelism,
        estimate_size_bytes(df) // REPARTITION_UNIT_BYTES,
    )
    return min(target_partitions, int(spark.conf.get("spark.sql.shuffle.partitions")))


@dataclass(frozen=True)
class KeySalter:
    """Tracks a table's hot keys and adds a salt column that splits each into several buckets."""

    on: list[str]
    column: str
    hot: DataFrame | None = None

    @classmethod
    def of(
        cls, df: DataFrame, on: Sequence[str], rows_per_salt: int, salt_col: str
    ) -> KeySalter:
        """Build a salter for the keys with more than about ``rows_per_salt`` rows.

        Counts are estimated from a sample. This affects only partitioning, never the join result.
        """
        fraction = min(SAMPLES_PER_SALT / rows_per_salt, 1.0)
        n_salts = F.expr(
            f"least(ceil(count / {fraction * rows_per_salt}D), {MAX_SALTS})"
        )
        hot_keys = (
            df.select(*on)
            .sample(fraction, seed=0)
            .groupBy(*on)
            .count()
            .select(*on, n_salts.alias("n_salts"))
            .where("n_salts > 1")
            .orderBy(F.desc("n_salts"))
            .limit(MAX_HOT_KEYS)
            .toArrow()
        )
        hot_keys_df = (
            F.broadcast(df.sparkSession.createDataFrame(hot_keys))
            if len(hot_keys)
            else None
        )
        return cls(list(on), salt_col, hot_keys_df)

    @property
    def keys(self) -> list[str]:
        """The join or grouping keys, including the salt column only if there are hot keys."""
        return self.on if self.hot is None else [*self.on, self.column]

    def deal(self, df: DataFrame) -> DataFrame:
        """Assign each row to one of its key's salt buckets.

        The hash includes the input partition ID so that duplicate rows are distributed too. Unlike
        a random number, it is deterministic across task retries.
        """
        row_hash = F.xxhash64(F.spark_partition_id(), *df.columns)
        return self._salted(df, lambda n_salts: F.pmod(row_hash, n_salts))

    def copy(self, df: DataFrame) -> DataFrame:
        """Replicate each row across all of its key's salt buckets."""
        return self._salted(
            df, lambda n_salts: F.explode(F.sequence(F.lit(0), n_salts - 1))
        )

    def _salted(self, df: DataFrame, salt_fn: Callable[[Column], Column]) -> DataFrame:
        if self.hot is None:
            return df
        # Salt null keys too: they never match, but an outer join still has to shuffle their rows.
        joined_df = null_safe_join(df, self.hot, self.on, "left")
        return joined_df.withColumn(
            self.column, salt_fn(F.coalesce("n_salts", F.lit(1)))
        ).drop("n_salts")


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    rows_per_salt: int | None = None,
    skewed_as: DataFrame | None = None,
) -> DataFrame:
    """Join skewed ``facts`` to a ``lookup`` that has few rows per key.

    The lookup is broadcast if it is small enough. Otherwise, hot keys in the facts are salted and
    their lookup rows are replicated for each salt. Detecting hot keys takes an extra scan of the
    facts; if they are expensive to compute, pass their source table as ``skewed_as``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be joined as {how!r}")
    if is_broadcastable(lookup):
        return facts.join(F.broadcast(lookup), list(on), how)
    salter = KeySalter.of(
        skewed_as or facts, on, rows_per_salt or ROWS_PER_SALT, "_salt"
    )
    replicated_df = salter.copy(lookup)
    if is_estimated_broadcastable(lookup):
        # Force a sort-merge join, or the planner would still broadcast based on the file size.
        replicated_df = replicated_df.hint("merge")
    return salter.deal(facts).join(replicated_df, salter.keys, how).drop("_salt")


def apply_bloom_filter(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep rows matching ``keys`` on its columns, plus false positives, without shuffling ``df``.

    Uses a fixed-size Bloom filter. Nulls compare as equal, and the column types must match.
    """
    return _join_bloom_filter(df, keys, "left_semi")


def bloom_anti_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti join ``df`` on the columns of ``keys``, shuffling only its Bloom filter matches."""
    false_positives_df = apply_bloom_filter(df, keys).join(
        keys, keys.columns, "left_anti"
    )
    return _join_bloom_filter(df, keys, "left_anti").unionByName(false_positives_df)


def _join_bloom_filter(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    key_cols = ", ".join(keys.columns)
    cell_sql = f"pmod(xxhash64({key_cols}), {FILTER_CELLS})"
    mask_sql = " | ".join(
        f"shiftleft(1L, hash({key_cols}) >> {6 * i} & 63)" for i in range(4)
    )
    bloom_df = keys.groupBy(F.expr(f"{cell_sql} AS _cell")).agg(
        F.expr(f"bit_or({mask_sql}) AS _bits")
    )
    might_contain = F.expr(f"{cell_sql} = _cell AND ({mask_sql}) & ~_bits = 0")
    return df.join(F.broadcast(bloom_df), might_contain, how)


@contextmanager
def repeated_lookup(
    facts: DataFrame, on: Sequence[str], sized_like: DataFrame
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Prepare an inner :func:`lookup_join` for iterative use, shuffling ``facts`` at most once.

    Yields a function that joins the facts to a lookup of about the same size as ``sized_like``.
    """
    if is_broadcastable(sized_like):
        yield lambda lookup: facts.join(F.broadcast(lookup), list(on))
        return
    salter = KeySalter.of(facts, on, ROWS_PER_SALT, "_salt")
    salted_df = repartition_for_fanout(salter.deal(facts), *salter.keys).persist()
    try:
        yield lambda lookup: salted_df.join(salter.copy(lookup), salter.keys).drop(
            "_salt"
        )
    finally:
        salted_df.unpersist()


def tiled_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner join two DataFrames whose join keys may be skewed on both sides.

    Salting both sides splits each hot key's cross product into tiles, each with its own join key.
    """
    left_salter = KeySalter.of(left, on, ROWS_PER_TILE, "_row")
    right_salter = KeySalter.of(right, on, ROWS_PER_TILE, "_column")
    join_keys = list(dict.fromkeys(left_salter.keys + right_salter.keys))
    left = right_salter.copy(left_salter.deal(left))
    right = left_salter.copy(right_salter.deal(right))
    n_partitions = max(_choose_partition_count(left), _choose_partition_count(right))
    left = left.repartition(n_partitions, *join_keys)
    right = right.repartition(n_partitions, *join_keys)
    return left.join(right.hint("merge"), join_keys).drop("_row", "_column")


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on identically named columns, treating nulls as equal."""
    aliases = {key: f"_right_{key}" for key in on}
    conditions: list[Column] = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )
