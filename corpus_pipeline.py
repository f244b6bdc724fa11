"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Its
result is written as Parquet to the shared checkpoint folder and read back, so losing an executor
never causes more than one stage to be recomputed. All stages except the last return documents.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamrank.llm import mixing, near_duplicates, packing, quality, queries, substrings
from roamrank.llm.corpus import workspace
from roamrank.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality.drop_low_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeats of earlier passages of 20 or more words, and drop documents left empty."""
    deduplicated_df = substrings.drop_repeated_passages(docs)
    return deduplicated_df.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources according to their weights. A document sampled twice appears twice."""
    return mixing.mix_documents(docs, queries.cyclic_weights(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the segments with their IDs."""
    return queries.with_checksums(packing.pack_documents(docs))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = queries.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        with workspace(spark) as checkpoint:
            docs = checkpoint(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument(
        "output", help="new folder for the padded sequences, as Parquet"
    )
    args = parser.parse_args()
    packing.assemble_sequences(run(build_session(), args.data_dir)).write.parquet(
        args.output
    )
