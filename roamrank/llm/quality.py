"""Quality filters with adaptive thresholds per language and source, using only built-in functions.

Metrics are computed once per document. Each signal is summarised per cohort (language and source) in
a quantile sketch: counts in logarithmic buckets, which merge exactly by addition (Masson, Rim and
Lee, 2019). A document is rejected if a signal lies far outside its cohort's quartiles. Unlike a fixed
percentile cutoff, these interquartile range (IQR) bounds drop nothing from a clean cohort.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roamrank.llm.words import WORD_PATTERN
from roamrank.scaling.joins import lookup_join
from roamrank.storage.scratch import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOL_PATTERN = "[#*$%&|<>]"
# Outlier bounds lie this many IQRs below the first quartile and above the third.
IQR_MULTIPLIER = 3.0
# Cohorts with fewer distinct texts fall back to the language-level sketch.
MIN_COHORT_SIZE = 30
# Sketch estimates are accurate to within 1% of the value plus 0.0001.
BUCKET_GROWTH, BUCKET_UNIT = 1.02, 0.01


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of two metrics. High outliers are flagged, as are low ones unless ``may_be_low``.

    ``least_spread`` is a floor on the IQR for cohorts with little variation, such as those where
    most documents contain no symbols.
    """

    part: str
    whole: str
    least_spread: float
    may_be_low: bool = True


QUALITY_SIGNALS = {
    "word_length": QualitySignal("word_chars", "n_words", 0.6, may_be_low=False),
    "symbols": QualitySignal("n_symbols", "n_words", 0.04),
    "repeated_lines": QualitySignal("n_dup_lines", "n_lines", 0.17),
    "repeated_words": QualitySignal("n_repeat_words", "n_words", 0.15),
    "non_letters": QualitySignal("n_non_letters", "word_chars", 0.09),
    "capitals": QualitySignal("n_capitals", "word_chars", 0.08),
}


def evaluate_quality(
    docs: DataFrame,
    passthrough_cols: Sequence[str] = ("doc_id",),
    sketches: DataFrame | None = None,
) -> DataFrame:
    """Return each row's ``passthrough_cols`` as ``row``, its metrics, ``outliers`` and ``kept`` flag.

    ``base_failed`` flags texts with fewer than 50 words, including null or empty ones, or with over
    half their words in repeated trigrams. ``outliers`` lists the signals outside their inclusive
    bounds. A null language or source forms a regular cohort, and a language with too few texts has
    no bounds. Duplicate rows get identical results.

    Bounds are computed from ``docs``, or from ``sketches`` built by :func:`sketch_signals`.
    """
    metrics = materialize(compute_text_metrics(docs, passthrough_cols))
    sketches = materialize(sketch_signals(metrics)) if sketches is None else sketches
    bounds = materialize(
        _resolve_cohort_bounds(metrics.select("cohort").distinct(), sketches)
    )
    outlier_labels = [
        F.when(
            ~_signal_ratio(signal).between(F.col("low")[name], F.col("high")[name]),
            name,
        )
        for name, signal in QUALITY_SIGNALS.items()
    ]
    return (
        lookup_join(metrics, bounds, ["cohort"], "left")
        .withColumn("outliers", F.array_compact(F.array(*outlier_labels)))
        .withColumn("kept", ~F.col("base_failed") & (F.size("outliers") == 0))
        .drop("cohort", "text_key", "low", "high")
    )


def drop_low_quality(docs: DataFrame, sketches: DataFrame | None = None) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with all their columns."""
    return evaluate_quality(docs, ["*"], sketches).where("kept").select("row.*")


def compute_text_metrics(
    docs: DataFrame, passthrough_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Compute the counts used by the quality rules over each document's full text."""
    text = F.coalesce("text", F.lit(""))
    tokenized = docs.select(
        F.struct(*passthrough_cols).alias("row"),
        F.struct("lang", "source")
        .cast("struct<lang: string, source: string>")
        .alias("cohort"),
        F.xxhash64(text).alias("text_key"),
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    prepared = tokenized.withColumns(
        {"solid": F.array_join("words", ""), "runs": _sorted_trigrams()}
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length("solid"),
        "n_symbols": F.regexp_count("solid", F.lit(SYMBOL_PATTERN)),
        "n_non_letters": F.regexp_count("solid", F.lit(r"[^\p{L}\p{M}]")),
        "n_capitals": F.regexp_count("solid", F.lit(r"\p{Lu}")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_trigram_words(F.col("runs")),
    }
    metric_cols = [count.cast("long").alias(name) for name, count in counts.items()]
    fails_base_rules = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    metrics = prepared.select("row", "cohort", "text_key", *metric_cols)
    return metrics.withColumn("base_failed", F.expr(fails_base_rules))


def sketch_signals(metrics: DataFrame) -> DataFrame:
    """Count texts per ``cohort``, ``signal`` and ``bucket``, ignoring texts with no words.

    Texts are deduplicated within each cohort so that duplicates cannot skew the distribution. To
    merge sketches from several corpora, union their rows.
    """
    buckets = [
        F.struct(
            F.lit(name).alias("signal"),
            _log_bucket(_signal_ratio(signal)).alias("bucket"),
        )
        for name, signal in QUALITY_SIGNALS.items()
    ]
    distinct_texts = metrics.where("n_words > 0").drop("row").distinct()
    signal_buckets = distinct_texts.select("cohort", F.inline(F.array(*buckets)))
    return signal_buckets.groupBy("cohort", "signal", "bucket").count()


def compute_outlier_bounds(sketches: DataFrame, scope: Column) -> DataFrame:
    """Merge sketches by ``scope`` and return ``low`` and ``high`` bounds as maps keyed by signal.

    Scopes with too few texts are omitted.
    """
    merged = sketches.groupBy(scope.alias("scope"), "signal", "bucket")
    merged = merged.agg(F.sum("count").alias("count"))
    window = Window.partitionBy("scope", "signal")
    cumulative_count = F.sum("count").over(window.orderBy("bucket"))
    total_count = F.sum("count").over(window)

    def estimate_quantile(probability: float) -> Column:
        bucket = F.min(
            F.when(F.col("so_far") >= probability * F.col("total"), F.col("bucket"))
        )
        return BUCKET_UNIT * (F.pow(F.lit(BUCKET_GROWTH), bucket) - 1)

    def get_signal_setting(name: str) -> Column:
        values = [getattr(signal, name) for signal in QUALITY_SIGNALS.values()]
        return F.map_from_arrays(F.lit(list(QUALITY_SIGNALS)), F.lit(values))[
            F.col("signal")
        ]

    margin = IQR_MULTIPLIER * F.greatest(
        F.col("third") - F.col("first"), get_signal_setting("least_spread")
    )
    bounds = {
        "low": F.when(get_signal_setting("may_be_low"), -float("inf")).otherwise(
            F.col("first") - margin
        ),
        "high": F.col("third") + margin,
    }
    bounds_by_signal = [
        F.map_from_entries(F.collect_list(F.struct("signal", bound))).alias(side)
        for side, bound in bounds.items()
    ]
    return (
        merged.withColumns({"so_far": cumulative_count, "total": total_count})
        .where(F.col("total") >= MIN_COHORT_SIZE)
        .groupBy("scope", "signal")
        .agg(
            estimate_quantile(0.25).alias("first"),
            estimate_quantile(0.75).alias("third"),
        )
        .groupBy("scope")
        .agg(*bounds_by_signal)
    )


def _resolve_cohort_bounds(cohorts: DataFrame, sketches: DataFrame) -> DataFrame:
    """Return each cohort's outlier bounds, falling back to its language's bounds."""
    language = F.struct("cohort.lang")
    cohort_bounds = compute_outlier_bounds(sketches, F.col("cohort")).toDF(
        "cohort", "own_low", "own_high"
    )
    language_bounds = compute_outlier_bounds(sketches, language)
    return (
        lookup_join(cohorts.withColumn("scope", language), language_bounds, ["scope"])
        .join(cohort_bounds, "cohort", "left")
        .selectExpr(
            "cohort",
            "coalesce(own_low, low) AS low",
            "coalesce(own_high, high) AS high",
        )
    )


def _signal_ratio(signal: QualitySignal) -> Column:
    return F.try_divide(signal.part, signal.whole)


def _log_bucket(value: Column) -> Column:
    return F.round(F.log(BUCKET_GROWTH, 1 + value / BUCKET_UNIT)).cast("int")


def _sorted_trigrams() -> Column:
    """Return the trigrams of ``words`` with their positions, sorted so duplicates are adjacent."""
    n_trigrams = F.greatest(F.size("words") - 2, F.lit(0))
    shifted_words = [
        F.slice("words", start, n_trigrams).alias(name)
        for start, name in enumerate("abc", 1)
    ]
    positions = F.slice(F.sequence(F.lit(0), n_trigrams), 1, n_trigrams).alias("at")
    return F.sort_array(F.arrays_zip(*shifted_words, positions))


def _count_repeated_trigram_words(trigrams: Column) -> Column:
    def get_repeated_positions(current: Column, index: Column) -> Column:
        previous = F.get(trigrams, index - 1)
        is_repeat = (
            (current.c == previous.c)
            & (current.b == previous.b)
            & (current.a == previous.a)
        )
        return F.when(
            is_repeat,
            F.array(
                *[trigram.at + n for trigram in (current, previous) for n in range(3)]
            ),
        )

    return F.size(
        F.array_distinct(
            F.flatten(F.array_compact(F.transform(trigrams, get_repeated_positions)))
        )
    )
