"""Top-k rankings, global and per group."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# For k up to this threshold, Spark itself pushes the per-group limit below the shuffle.
GROUP_LIMIT_CONFIG_KEY = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_k(
    df: DataFrame, order: Sequence[Column | str], k: int, per: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``k`` rows of each group by ``order``, with a 1-based ``rank_no``.

    Each input partition is limited to ``k`` rows per group before the shuffle, so no task has to
    process an entire large group.
    """
    if k < 1:
        raise ValueError(f"a list needs a length of at least 1, not {k}")

    def rank_and_limit(candidates_df: DataFrame, *keys: str) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        return candidates_df.withColumn("rank_no", row_number).where(
            F.col("rank_no") <= k
        )

    if not per:
        return rank_and_limit(df.orderBy(*order).limit(k))
    if k > int(df.sparkSession.conf.get(GROUP_LIMIT_CONFIG_KEY)):
        df = rank_and_limit(
            df.withColumn("_input", F.spark_partition_id()), *per, "_input"
        )
    return rank_and_limit(df.drop("_input"), *per)


def union_sections(
    sections: Mapping[str, DataFrame], label: str = "section"
) -> DataFrame:
    """Union the sections, storing each one's name in ``label``. Missing columns are null."""
    labeled_dfs = [
        df.select(F.lit(name).alias(label), "*") for name, df in sections.items()
    ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), labeled_dfs)
