"""Mix sources to target weights using weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source is a queue of its documents in seeded random order, repeated for every allowed epoch.
A document's virtual finish time is its queue's cumulative word count divided by the source's target.
Documents are selected in finish-time order until the budget is exhausted, so every prefix of the mix
also follows the target proportions. Both running totals are computed over range partitions,
regardless of the size or number of sources, and shuffle only word counts rather than text.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamrank.llm.corpus import (
    DOC_KEY_COLUMNS,
    doc_key_columns,
    repeat_rows,
    row_struct,
    workspace,
)
from roamrank.llm.words import WORD_PATTERN
from roamrank.scaling.joins import lookup_join
from roamrank.scaling.ordered import with_running_totals
from roamrank.storage.scratch import materialize

BUDGET_SHARE = 1.5
MAX_EPOCHS = 2

Weights = DataFrame | Mapping[str | None, float]
_ENTRY_KEY_COLUMNS = ["queue", *DOC_KEY_COLUMNS]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget_share: float = BUDGET_SHARE,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id, source, size, source_size, target, taken, positions`` for each input row.

    The budget is ``budget_share`` times the total word count. It is split across sources by
    ``weights``, a mapping or a DataFrame of ``source, weight``. Each target is capped at
    ``max_epochs`` times the source's size, and the excess is redistributed to the other sources.
    ``taken`` is the number of words the row contributes, and ``positions`` holds the word offset of
    each of its occurrences in the mix.

    Null is treated as a regular source. Sources without a positive weight and texts that are null
    or have no words are never selected. Duplicate rows each count and are selected together. Ties
    in finish time are broken by the seeded order, so the plan is independent of input partitioning.
    """
    plan = repeat_rows(
        _build_distinct_plan(docs, weights, budget_share, max_epochs, seed), "copies"
    )
    words_taken = (F.col("size") * F.size("positions")).alias("taken")
    return plan.select(
        "doc_id", "queue.*", "size", "source_size", "target", words_taken, "positions"
    )


def mix_documents(
    docs: DataFrame,
    weights: Weights,
    budget_share: float = BUDGET_SHARE,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Return the rows selected by :func:`plan_mix`, once per occurrence and in mix order."""
    plan = _build_distinct_plan(docs, weights, budget_share, max_epochs, seed).select(
        *_ENTRY_KEY_COLUMNS, "positions"
    )
    rows = docs.select(_null_safe_source_key(), *doc_key_columns(), row_struct()).join(
        plan, _ENTRY_KEY_COLUMNS
    )
    occurrences = rows.select("row", F.explode("positions").alias("position"))
    return occurrences.orderBy("position").select("row.*")


def compute_source_targets(
    sources: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Add each source's ``target`` word count to a DataFrame of ``source_size`` and ``weight``.

    Uses water-filling: a target is the weight times a common level, capped at the source's limit.
    Sources saturate in order of size divided by weight. Assuming that the first k are saturated
    gives a lower bound on the level, so the true level is the maximum over all k.
    """
    limit = max_epochs * F.col("source_size")
    weighted_sources = sources.where("weight > 0").select(
        "weight", limit.alias("limit")
    )
    total_limit = weighted_sources.agg(F.sum("limit")).first()[0] or 0
    reverse_saturation_order = [F.desc(F.col("limit") / F.col("weight"))]
    running_total_cols = {"open_weight": "weight", "open_limit": "limit"}
    running_totals = with_running_totals(
        weighted_sources, running_total_cols, reverse_saturation_order
    )
    level = running_totals.agg(
        F.max((budget - total_limit + F.col("open_limit")) / F.col("open_weight"))
    )
    return sources.withColumn(
        "target", F.least(F.col("weight") * (level.first()[0] or 0), limit)
    )


def _null_safe_source_key() -> Column:
    """Wrap the source in a struct to make it a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("queue")


def _build_distinct_plan(
    docs: DataFrame, weights: Weights, budget_share: float, max_epochs: int, seed: int
) -> DataFrame:
    """Build the mix plan with duplicate rows collapsed into one row and counted in ``copies``."""
    if budget_share < 0 or max_epochs < 1:
        raise ValueError("a mix needs a budget of at least 0 and at least one epoch")
    spark = docs.sparkSession
    if not isinstance(weights, DataFrame):
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        weights = spark.createDataFrame(weight_rows, "source string, weight double")
    word_count = (
        F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN))
        .cast("long")
        .alias("size")
    )
    with workspace(spark) as persist_result:
        entries = materialize(
            docs.groupBy(
                _null_safe_source_key(), *doc_key_columns(), "doc_id", word_count
            )
            .agg(F.count("*").alias("copies"))
            .withColumn("words", F.col("size") * F.col("copies"))
        )
        source_weights = weights.select(
            _null_safe_source_key(), F.lit(0), F.greatest(F.col("weight"), F.lit(0.0))
        )
        sources = materialize(
            entries.select("queue", "words", F.lit(0.0).alias("weight"))
            .union(source_weights)
            .groupBy("queue")
            .agg(F.sum("words").alias("source_size"), F.sum("weight").alias("weight"))
        )
        budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
        entries = lookup_join(
            entries, compute_source_targets(sources, budget, max_epochs), ["queue"]
        )
        selected = _assign_mix_positions(
            entries.where("size > 0 AND target > 0"), budget, max_epochs, seed
        )
        positions = F.coalesce("positions", F.array().cast("array<long>"))
        return persist_result(
            entries.join(selected, _ENTRY_KEY_COLUMNS, "left").withColumn(
                "positions", positions
            )
        )


def _assign_mix_positions(
    entries: DataFrame, budget: float, max_epochs: int, seed: int
) -> DataFrame:
    """Return the mix ``positions`` of the entries that are scheduled within the budget."""
    random_key = F.xxhash64(F.lit(seed), "doc_key").alias("draw")
    keyed_entries = entries.select(
        *_ENTRY_KEY_COLUMNS, "words", "source_size", "target", random_key
    )
    queued = with_running_totals(
        keyed_entries, {"sent": "words"}, ["draw", *DOC_KEY_COLUMNS], ["queue"]
    )
    finish_time = F.expr("(epoch * source_size + sent) / target").alias("finish")
    epoch_entries = queued.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1)))
    )
    scheduled = epoch_entries.select(*_ENTRY_KEY_COLUMNS, "words", "draw", finish_time)
    return (
        with_running_totals(
            scheduled, {"spent": "words"}, ["finish", "draw", *_ENTRY_KEY_COLUMNS]
        )
        .where(F.col("spent") <= budget)
        .groupBy(*_ENTRY_KEY_COLUMNS)
        .agg(
            F.sort_array(F.collect_list(F.col("spent") - F.col("words"))).alias(
                "positions"
            )
        )
    )
