"""URL filtering with allow/block rules and a gradient-boosted tree fallback for unmatched URLs.

MLlib fits the trees on a bounded sample of the labelled URLs. They are then compiled to one SQL
expression, so that rules, features and scores are all evaluated with built-in functions.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamrank.llm.corpus import row_struct
from roamrank.scaling.joins import lookup_join
from roamrank.storage import files
from roamrank.storage.scratch import materialize

MAX_TRAINING_URLS = 100_000
URLS_PER_TASK = 10_000
N_TREES = 16
TREE_DEPTH = 4
LEARNING_RATE = 0.3
BLOCK_THRESHOLD = 0.5
# Pseudo-count that smooths each suffix's block rate towards the global block rate.
SUFFIX_SMOOTHING = 10

# Source column and regex for each kind of suffix: the top-level domain, the last two labels of the
# host, and the file extension.
SUFFIX_PATTERNS = {
    "top_level": ("host", r"(?:^|\.)([^.:]*+)(?::\d*)?\z"),
    "domain": ("host", r"(?:^|\.)([^.:]*+\.[^.:]*+)(?::\d*)?\z"),
    "extension": ("path", r"\.([^./]*+)\z"),
}
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def url_parts(url: Column) -> list[Column]:
    """Return non-null ``url``, ``host`` (ASCII-lowercased) and ``path`` columns."""
    url = F.coalesce(url, F.lit(""))
    host = F.translate(
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1), _UPPER, _UPPER.lower()
    )
    path = F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)
    return [url.alias("url"), host.alias("host"), path.alias("path")]


def lexical_features() -> dict[str, Column]:
    """Return lexical feature expressions over the columns of :func:`url_parts`."""
    url = F.col("url")
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    length = F.greatest(F.length(url), F.lit(1))

    def count_matches(text: Column | str, pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def accumulate_entropy(acc: Column, character: Column) -> Column:
        probability = 1 - F.length(F.replace(url, character)) / length
        return acc - probability * F.log2(probability)

    characters = F.array_distinct(F.regexp_extract_all(url, F.lit("(?s)."), 0))
    return {
        "length": F.length(url),
        "host_length": F.length("host"),
        "host_depth": count_matches("host", r"[^.]+"),
        "path_depth": count_matches("path", r"[^/]+"),
        "digit_ratio": count_matches(url, "[0-9]") / length,
        "host_digit_ratio": count_matches("host", "[0-9]")
        / F.greatest(F.length("host"), F.lit(1)),
        "n_marks": count_matches(url, "[-_%@~]"),
        "entropy": F.aggregate(characters, F.lit(0.0), accumulate_entropy),
        "n_parameters": count_matches(query, "[^&]+"),
        "query_length": F.length(query),
    }


def apply_rules(pages: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Return each input ``row`` with its URL parts, matching ``rule`` and ``verdict``.

    ``rules`` maps a lowercase host and path prefix, such as ``example.com/en/``, to ``allow`` or
    ``block``. A rule matches that path prefix on its host and all subdomains. The longest rule
    wins, with ties broken by code point order. If none matches, ``rule`` and ``verdict`` are null.
    Rules are embedded in the query plan, which scales to a few thousand of them.
    """
    if any(
        "/" not in rule or verdict not in ("allow", "block")
        for rule, verdict in rules.items()
    ):
        raise ValueError(
            "a rule is a host and a path, and its verdict is allow or block"
        )
    sorted_rules = sorted(rules, key=lambda rule: (-len(rule), rule))

    def matches_rule(rule: Column) -> Column:
        host = F.substring_index(rule, "/", 1)
        in_domain = F.concat(F.lit("."), "host").endswith(F.concat(F.lit("."), host))
        return in_domain & F.col("path").startswith(F.substr(rule, F.length(host) + 1))

    rule_array = F.lit(sorted_rules).cast("array<string>")
    verdicts = F.lit([rules[rule] for rule in sorted_rules]).cast("array<string>")
    return (
        pages.select(row_struct(), *url_parts(F.col("url")))
        .withColumn("rule", F.get(F.filter(rule_array, matches_rule), 0))
        .withColumn(
            "verdict", F.try_element_at(F.map_from_arrays(rule_array, verdicts), "rule")
        )
    )


@dataclass(frozen=True)
class UrlModel:
    """A tree ensemble as a SQL ``margin``, with label counts by ``kind`` and ``suffix``."""

    margin: str
    suffix_counts: DataFrame
    blocked_share: float

    @classmethod
    def train(
        cls, labelled_urls: DataFrame, max_urls: int = MAX_TRAINING_URLS, seed: int = 0
    ) -> UrlModel:
        """Train on a DataFrame with ``url`` and boolean ``blocked`` columns.

        Suffix statistics use all distinct rows. The trees are fitted on a hash-based sample of at
        most ``max_urls`` rows. Unlabelled rows are ignored. If only one class is present, the model
        always predicts it; with no labels, it allows every URL.
        """
        sample_hash = F.xxhash64(F.lit(seed), "url")
        examples = materialize(
            labelled_urls.where(F.col("blocked").isNotNull())
            .select("url", F.col("blocked").cast("int").alias("label"))
            .distinct()
            .select(*url_parts(F.col("url")), "label", sample_hash.alias("draw"))
            .withColumn("fold", F.pmod("draw", F.lit(2)))
        )
        n_urls, prior = examples.agg(
            F.count("*"), F.coalesce(F.avg("label"), F.lit(0.0))
        ).first()
        counts = materialize(_suffix_counts(examples))
        if prior in (0, 1):
            return cls(f"double('{'+' if prior else '-'}infinity')", counts, prior)

        # Prefilter to slightly more than the sample size so that the sort and limit are cheap.
        prefilter = F.col("draw") / 2.0**64 + 0.5 <= (1.1 * max_urls + 100) / n_urls
        sample = materialize(
            examples.where(prefilter).orderBy("draw", "label").limit(max_urls)
        )
        # Use out-of-fold suffix statistics to prevent target leakage.
        featurized = _with_features(sample, counts, prior, F.array(1 - F.col("fold")))
        train_df = featurized.select(
            "draw", "label", array_to_vector("features").alias("features")
        )
        n_partitions = min(n_urls, max_urls) // URLS_PER_TASK + 1
        train_df = train_df.repartition(n_partitions).sortWithinPartitions(
            "draw", "label"
        )
        return cls(_fit_trees(train_df, seed), counts, prior)

    def save(self, folder: str) -> None:
        """Save the model to a new ``folder``, so that later crawls are scored consistently."""
        spark = self.suffix_counts.sparkSession
        if files.list_names(spark, folder):
            raise FileExistsError(f"{folder} is not empty")
        self.suffix_counts.write.parquet(f"{folder}/suffix_counts")
        metadata = {"margin": self.margin, "blocked_share": self.blocked_share}
        files.write_json(spark, f"{folder}/model.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> UrlModel:
        """Load a saved model. Its trees are executed as SQL, so only load from a trusted folder."""
        metadata = files.read_json(spark, f"{folder}/model.json")
        if metadata is None:
            raise FileNotFoundError(f"there is no finished model in {folder}")
        return cls(
            suffix_counts=spark.read.parquet(f"{folder}/suffix_counts"), **metadata
        )

    def score(self, urls: DataFrame) -> DataFrame:
        """Add ``block_score`` (0 to 1) to a DataFrame with the columns of :func:`url_parts`."""
        featurized = _with_features(
            urls, self.suffix_counts, self.blocked_share, F.lit([0, 1])
        )
        probability = 1 / (1 + F.exp(-2 * F.expr(self.margin)))
        return featurized.select(*urls.columns, probability.alias("block_score"))


def classify_urls(
    pages: DataFrame,
    rules: Mapping[str, str],
    model: UrlModel | None = None,
    block_above: float = BLOCK_THRESHOLD,
) -> DataFrame:
    """Run :func:`apply_rules`, add ``block_score``, and fall back to the model for unmatched URLs.

    The model blocks scores over ``block_above``. If ``model`` is omitted, one is trained on the
    rule-labelled URLs, generalizing the rules to similar URLs. A null URL or one without ``://``
    has an empty host and path and is scored normally. Duplicate rows get the same verdict.
    """
    labelled = apply_rules(pages, rules)
    model = model or UrlModel.train(
        labelled.selectExpr("url", "verdict = 'block' AS blocked")
    )
    prediction = F.when(F.col("block_score") > block_above, "block").otherwise("allow")
    return model.score(labelled).withColumn(
        "verdict", F.coalesce("verdict", prediction)
    )


def _extract_suffix(kind: str) -> Column:
    return F.regexp_extract(*SUFFIX_PATTERNS[kind], 1)


def _suffix_counts(examples: DataFrame) -> DataFrame:
    """Compute per-fold ``n_urls`` and ``n_blocked`` for each ``kind`` and ``suffix``."""

    def sum_by_fold(value_sql: str) -> Column:
        return F.array(
            *[F.expr(f"sum(if(fold = {fold}, {value_sql}, 0))") for fold in (0, 1)]
        )

    suffixes = F.map_from_arrays(
        F.lit(list(SUFFIX_PATTERNS)), F.array(*map(_extract_suffix, SUFFIX_PATTERNS))
    )
    return (
        examples.select("fold", "label", F.explode(suffixes).alias("kind", "suffix"))
        .groupBy("kind", "suffix")
        .agg(sum_by_fold("1").alias("n_urls"), sum_by_fold("label").alias("n_blocked"))
    )


def _with_features(
    urls: DataFrame, counts: DataFrame, prior: float, folds: Column
) -> DataFrame:
    """Add the ``features`` array, using suffix statistics from the given ``folds``."""

    def sum_over_folds(column: str) -> Column:
        total = F.aggregate(
            folds, F.lit(0.0), lambda acc, fold: acc + F.get(column, fold.cast("int"))
        )
        return F.coalesce(total, F.lit(0.0))

    features = list(lexical_features().values())
    for kind in SUFFIX_PATTERNS:
        columns = kind, f"{kind}_urls", f"{kind}_blocked"
        lookup = counts.where(F.col("kind") == kind).drop("kind").toDF(*columns)
        urls = lookup_join(
            urls.withColumn(kind, _extract_suffix(kind)), lookup, [kind], "left"
        )
        n_urls = sum_over_folds(columns[1])
        n_blocked = sum_over_folds(columns[2])
        features.append(
            (n_blocked + SUFFIX_SMOOTHING * prior) / (n_urls + SUFFIX_SMOOTHING)
        )
        features.append(F.floor(F.log2(1 + n_urls / F.size(folds))))
    return urls.withColumn(
        "features", F.array(*[value.cast("double") for value in features])
    )


def _fit_trees(train_df: DataFrame, seed: int) -> str:
    """Fit the boosted trees and return their weighted sum as SQL over the ``features`` array."""
    train_df = train_df.persist()
    try:
        classifier = GBTClassifier(
            maxIter=N_TREES, maxDepth=TREE_DEPTH, stepSize=LEARNING_RATE
        )
        model = classifier.setSeed(seed).setCheckpointInterval(-1).fit(train_df)
    finally:
        train_df.unpersist()
    roots = [tree._java_obj.rootNode() for tree in model.trees]
    return " + ".join(
        _tree_node_to_sql(root, weight)
        for root, weight in zip(roots, model.treeWeights)
    )


def _tree_node_to_sql(node, weight: float) -> str:
    if node.numDescendants() == 0:
        return f"{weight * node.prediction()!r}D"
    split = node.split()
    left = _tree_node_to_sql(node.leftChild(), weight)
    right = _tree_node_to_sql(node.rightChild(), weight)
    return f"if(features[{split.featureIndex()}] <= {split.threshold()!r}D, {left}, {right})"
