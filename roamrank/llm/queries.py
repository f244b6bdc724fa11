"""Predefined corpus queries over a directory of input files; each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamrank.llm import (
    captures,
    fingerprints,
    mixing,
    near_duplicates,
    packing,
    quality,
    substrings,
    token_counts,
    urls,
    warc,
)
from roamrank.llm.language_model import LanguageModel
from roamrank.scaling.ordered import with_position
from roamrank.sources.readers import table_path

# Weights assigned round-robin to sources sorted by name.
WEIGHT_CYCLE = [3.0, 1.0, 2.0]
N_FOLDS, HELD_OUT_FOLD = 7, 2
TOKEN_LIMIT = 512
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "pages"))


def archived_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one nested row per capture from a directory of WARC files."""
    return captures.assemble_captures(
        warc.read_records(spark, f"{data_dir}/*.{{warc,warc.gz}}")
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and estimated number of distinct shingles."""
    fingerprint = fingerprints.fingerprint("text").alias("fingerprint")
    fingerprinted_docs = read_documents(spark, data_dir).select("doc_id", fingerprint)
    return fingerprinted_docs.withColumn(
        "n_shingles", fingerprints.estimate_distinct_shingles(F.col("fingerprint"))
    )


def cyclic_weights(docs: DataFrame) -> DataFrame:
    """Assign each ``source`` a ``weight``, cycling through 3, 1, 2 in code point order, nulls last."""
    sources = with_position(
        docs.select("source").distinct(), [F.asc_nulls_last("source")]
    )
    weight_index = (F.col("position") % len(WEIGHT_CYCLE)).cast("int")
    return sources.select(
        "source", F.get(F.lit(WEIGHT_CYCLE), weight_index).alias("weight")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a mix of 150% of the corpus, in up to two epochs."""
    docs = read_documents(spark, data_dir)
    plan = mixing.plan_mix(docs, cyclic_weights(docs))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed in previously seen 20-word spans, and hash the rest."""
    remaining_text = F.coalesce("text", F.lit(""))
    normalized_text = F.trim(
        F.regexp_replace(remaining_text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return substrings.remove_repeated_spans(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "row.doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on six of the corpus's seven folds."""
    fold = F.crc32(F.col("doc_id").cast("string")) % N_FOLDS
    held_out = fold.eqNullSafe(HELD_OUT_FOLD).alias("held_out")
    docs = read_documents(spark, data_dir).select("doc_id", held_out, "text")
    model = LanguageModel.train(docs.where("NOT held_out"))
    return docs.withColumn("scores", model.score("text")).select(
        "doc_id",
        "held_out",
        "scores.n_tokens",
        "scores.n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        F.col("scores.unigram_score").alias("base_score"),
        "scores.score",
        "scores.perplexity",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's component and link count at Jaccard >= 0.75 over five-word shingles."""
    return near_duplicates.similarity_classes(read_documents(spark, data_dir))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to trees trained on rule-labelled pages."""
    classified = urls.classify_urls(
        read_pages(spark, data_dir).select("page_id", "url"), URL_RULES
    )
    return classified.select(
        "row.page_id", "host", "path", "rule", "verdict", "block_score"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position and checksum of each document segment in 1,024-token sequences."""
    return with_checksums(packing.pack_documents(read_documents(spark, data_dir))).drop(
        "ids"
    )


def with_checksums(segments: DataFrame) -> DataFrame:
    """Add a CRC-32 of each packed segment's token ids so that a data loader can verify them."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes the base rules and cohort outlier bounds."""
    return quality.evaluate_quality(read_documents(spark, data_dir)).select(
        "row.doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.array_join("outliers", ",").alias("outliers"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 512 tokens."""
    counts = token_counts.count_tokens(read_documents(spark, data_dir))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
