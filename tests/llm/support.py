"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    " One\n",
    "É é ß 漢字 😀 a\xa0b \x00 \x00\x00 end",
    "x" * 5_000,
    "x" * 4_999 + "y",
    "same " * 60,
]
# Intermediate and output column names that may also appear in an input table.
CONFLICTING_COLUMNS = (
    "row doc_key doc_order words size weight target position queue spans result n_words kept"
    " component copies cohort rule verdict host path features start length count digest"
).split()

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words_of(text: str | None, fold: bool = False) -> list[str]:
    return re.findall(
        r"[^ \t-\r]+", (text or "").translate(_ASCII_LOWERCASE_TABLE if fold else {})
    )


def windows(words: Sequence, size: int) -> list[tuple]:
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def get_shingles(text: str | None, size: int = 5) -> set[tuple]:
    words = words_of(text, fold=True)
    return set(windows(words, min(size, len(words)))) if words else set()


def generate_text(rng: random.Random, n_words: int, vocabulary: int = 3_000) -> str:
    """Generate ``n_words`` random space-separated words of three to seven letters."""
    word_ids = (rng.randrange(vocabulary) for _ in range(n_words))
    letters = string.ascii_lowercase
    return " ".join(
        "".join(letters[n // 26**i % 26] for i in range(3 + n % 5)) for n in word_ids
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = generate_text(
            rng, 1 + rng.randrange(2)
        ).split()
    return " ".join(words)


def make_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], n_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` rows with optional ``lang`` and ``source``."""
    padded_rows = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    return spark.createDataFrame(padded_rows, DOCUMENT_SCHEMA).coalesce(n_partitions)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})
