"""Document fingerprints: bottom-k sketches of a text's word shingle hashes.

The lowest hashes of a set are a uniform sample of it, and a union's lowest hashes all appear in the
sketches of its inputs. Fingerprints therefore merge losslessly, and estimate Jaccard similarity and
containment (Broder, 1997) and the number of distinct shingles (Beyer et al., 2007), with an error
of about 1 / sqrt(k). Results are exact for sets of fewer than k shingles. A fingerprint is an
ascending ``array<long>``; only fingerprints built with the same settings can be compared.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamrank.llm.corpus import make_batched_text_udf
from roamrank.llm.words import SHINGLE_WORDS, shingle_sets
from roamrank.scaling.ranking import top_k

SKETCH_SIZE = 128
MAX_HASH = 2**63 - 1


def fingerprint(
    text: Column | str, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the fingerprint of a full text, ignoring ASCII case and whitespace differences.

    A text shorter than a shingle counts as one shingle. A null text or one without words has an
    empty fingerprint. The result depends only on the text, so duplicates get equal fingerprints.
    """
    if k < 2 or shingle_words < 1:
        raise ValueError(
            "a fingerprint needs at least two hashes and one word per shingle"
        )
    return make_batched_text_udf(
        lambda texts: shingle_sets(texts, shingle_words).heads(k).to_lists(),
        "array<long>",
    )(text)


def merge(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Merge two fingerprints into the fingerprint of the union of their shingles.

    Merging chunks that overlap by ``shingle_words - 1`` words gives the full text's fingerprint.
    """
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def merge_fingerprints_by_group(
    df: DataFrame,
    group_columns: Sequence[str],
    column: str = "fingerprint",
    k: int = SKETCH_SIZE,
) -> DataFrame:
    """Merge the fingerprints in each group, such as the chapters of a book or the pages of a site.

    A null key forms its own group, and a null fingerprint is treated as empty. Each task emits at
    most ``k`` hashes per group, so groups can be arbitrarily large.
    """
    group_key = F.struct(*group_columns).alias("group")
    hashes_df = df.select(group_key, F.explode_outer(column).alias("hash")).distinct()
    bottom_k_df = top_k(hashes_df, [F.asc_nulls_last("hash")], k, ["group"])
    merged_df = bottom_k_df.groupBy("group").agg(
        F.sort_array(F.collect_list("hash")).alias("hashes")
    )
    return merged_df.select("group.*", F.col("hashes").alias(column))


def estimate_jaccard(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two texts' shingle sets; 1 if both are empty."""
    union_sketch = merge(a, b, k)
    n_shared = F.size(F.array_intersect(F.array_intersect(a, b), union_sketch))
    return F.coalesce(F.try_divide(n_shared, F.size(union_sketch)), F.lit(1.0))


def estimate_containment(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the fraction of the shingles of ``a`` that are in ``b``; 1 if ``a`` is empty.

    Only hashes of ``a`` within the bottom-k threshold of ``b`` are compared. The result is null if
    there are none, which is likely when ``b`` is over ``k`` times as long.
    """
    threshold = F.coalesce(F.get(b, k - 1), F.lit(MAX_HASH))
    sample_size = F.size(F.filter(a, lambda value: value <= threshold))
    containment = F.try_divide(F.size(F.array_intersect(a, b)), sample_size)
    return F.when(F.size(a) == 0, 1.0).otherwise(containment)


def estimate_distinct_shingles(sketch: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the number of distinct shingles."""
    estimate = F.try_divide(F.lit((k - 1.0) * MAX_HASH), F.get(sketch, k - 1))
    return F.coalesce(estimate, F.size(sketch))


def to_hex(sketch: Column) -> Column:
    """Encode a fingerprint as 16 hexadecimal digits per hash."""
    return F.array_join(
        F.transform(sketch, lambda value: F.lpad(F.hex(value), 16, "0")), ""
    )


def from_hex(hex_string: Column) -> Column:
    """Decode a fingerprint encoded by :func:`to_hex`."""
    hex_hashes = F.regexp_extract_all(hex_string, F.lit(".{16}"), 0)
    return F.transform(hex_hashes, lambda value: F.conv(value, 16, 10).cast("long"))
