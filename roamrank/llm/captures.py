"""Web captures and their WARC records: the request, the response and the crawler's metadata.

Crawlers link these records with ``WARC-Concurrent-To`` in either direction, and the records of one
capture may be spread across archives. Links are resolved using only the record ids, and the full
records are grouped into captures afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamrank.llm.corpus import row_struct
from roamrank.llm.warc import HEADER_FIELDS, payload_digest
from roamrank.scaling.joins import lookup_join
from roamrank.storage.scratch import materialize

IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# Record types that contain or reference the fetched content.
RESPONSE_RECORD_TYPES = ("response", "revisit", "resource")


def build_capture_records(fetches: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """Build a request, a response or revisit, and a metadata record for each fetch.

    ``fetches`` has ``fetch_id``, ``url``, a string ``date``, and the binary columns ``payload``,
    ``metadata``, ``request_head`` and ``response_head``. Both heads include the trailing blank
    line. A null payload is treated as empty.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the fetch with the lowest id (nulls
    last) becomes a response and the others become revisits of it. Record ids are derived from the
    content, so reruns produce the same ids and duplicate rows produce duplicate records.
    """
    hashed_df = fetches.select(
        "fetch_id",
        "url",
        "date",
        "request_head",
        "response_head",
        "metadata",
        F.coalesce("payload", F.lit(b"")).alias("payload"),
    ).withColumn("digest", payload_digest("payload"))
    hashed_df = hashed_df.withColumn(
        "fetch", F.md5(F.to_json(F.struct("fetch_id", "url", "date", "digest")))
    )
    first_fetch = F.min(F.struct(F.isnull("fetch_id"), "fetch_id", "fetch"))["fetch"]
    originals_df = materialize(
        hashed_df.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(first_fetch.alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )

    is_revisit = F.coalesce(F.col("original") != F.col("fetch"), F.lit(False))
    response_id = _record_id("fetch", 1)
    has_head = F.length("response_head") > 0
    records = [
        _build_record_struct(
            record_type=F.lit("request"),
            record_id=_record_id("fetch", 0),
            content_type=F.lit("application/http; msgtype=request"),
            concurrent_to=F.array(response_id),
            http_head=F.col("request_head"),
        ),
        _build_record_struct(
            record_type=F.when(is_revisit, "revisit").otherwise("response"),
            record_id=response_id,
            refers_to=F.when(is_revisit, _record_id("original", 1)),
            profile=F.when(is_revisit, IDENTICAL_PAYLOAD_PROFILE),
            declared_digest=F.concat(F.lit("sha1:"), "digest"),
            content_type=F.when(has_head, "application/http; msgtype=response"),
            http_head=F.col("response_head"),
            payload=F.when(~is_revisit, F.col("payload")),
        ),
        _build_record_struct(
            record_type=F.lit("metadata"),
            record_id=_record_id("fetch", 2),
            content_type=F.lit("application/warc-fields"),
            concurrent_to=F.array(response_id),
            payload=F.col("metadata"),
        ),
    ]
    return lookup_join(hashed_df, originals_df, ["digest"], "left").select(
        F.inline(F.array(*records))
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one nested row per capture: ``capture_id, target_uri, request, response, metadata``.

    ``records`` has ``record_id``, ``record_type``, ``target_uri`` and ``concurrent_to``; the nested
    records keep these and all other columns. Each response, revisit or resource is the ``response``
    of one capture and supplies the capture id. A request is linked to it if either references the
    other, or both reference the same record. Metadata is linked by the same rule, through either
    the response or the request.

    A record that matches several captures is assigned to the lowest id. An unmatched record becomes
    its own capture without a response, as does any request after a capture's first. Records of
    other types or with a null id are dropped. Records are deduplicated by id, and ``copies`` counts
    the occurrences of the capture's own id.
    """
    role = F.when(
        F.col("record_type").isin(*RESPONSE_RECORD_TYPES), "response"
    ).otherwise(F.col("record_type"))
    valid_df = materialize(
        records.select("record_id", role.alias("role"), row_struct()).where(
            "record_id IS NOT NULL AND role IN ('request', 'response', 'metadata')"
        )
    )
    linked_ids = F.array_prepend(
        F.coalesce("row.concurrent_to", F.array()), F.col("record_id")
    )
    links_df = valid_df.select("record_id", "role", F.explode(linked_ids).alias("link"))
    responses_df, requests_df, metadata_df = (
        links_df.where(F.col("role") == role_name).drop("role")
        for role_name in ("response", "request", "metadata")
    )

    lookup_df = responses_df.selectExpr("link", "record_id AS capture_id")
    first_request = F.min("record_id").alias("record_id")
    first_requests_df = materialize(
        _resolve_capture_ids(requests_df, lookup_df)
        .groupBy("capture_id")
        .agg(first_request)
    )
    lookup_df = lookup_df.union(
        requests_df.join(first_requests_df, "record_id").select("link", "capture_id")
    )
    assignments_df = first_requests_df.unionByName(
        _resolve_capture_ids(metadata_df, lookup_df)
    )

    def select_by_role(role_name: str) -> Column:
        return F.when(F.col("role") == role_name, F.struct("record_id", "row"))

    sorted_metadata = F.array_sort(
        F.collect_list(select_by_role("metadata")),
        lambda a, b: F.when(a.record_id < b.record_id, -1).otherwise(1),
    )
    return (
        valid_df.groupBy("record_id")
        .agg(
            F.first("role").alias("role"),
            F.first("row").alias("row"),
            F.count("*").alias("n"),
        )
        .join(assignments_df, "record_id", "left")
        .withColumn("capture_id", F.coalesce("capture_id", "record_id"))
        .groupBy("capture_id")
        .agg(
            F.expr("max(if(record_id = capture_id, n, 0))").alias("copies"),
            F.get(F.collect_list(select_by_role("request")), 0)["row"].alias("request"),
            F.get(F.collect_list(select_by_role("response")), 0)["row"].alias(
                "response"
            ),
            sorted_metadata["row"].alias("metadata"),
        )
        .selectExpr(
            "capture_id",
            "coalesce(response, request, get(metadata, 0)).target_uri AS target_uri",
            "request",
            "response",
            "metadata",
            "copies",
        )
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Add ``original``, the full capture that a revisit refers to, or null if it is missing."""
    originals_df = captures.selectExpr("capture_id AS wanted", "struct(*) AS original")
    # Other captures join on their own id, which avoids skew from null join keys.
    join_key = F.coalesce("response.refers_to", "capture_id").alias("wanted")
    joined_df = lookup_join(
        captures.select(join_key, row_struct()), originals_df, ["wanted"], "left"
    )
    is_revisit = F.expr(
        "row.response.record_type = 'revisit' AND wanted != row.capture_id"
    )
    return joined_df.select(
        "row.*", F.when(is_revisit, F.col("original")).alias("original")
    )


def _resolve_capture_ids(links_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Return the lowest ``capture_id`` that each record's links match in ``lookup_df``."""
    min_capture_id = F.min("capture_id").alias("capture_id")
    matched_df = lookup_join(
        links_df, lookup_df.groupBy("link").agg(min_capture_id), ["link"]
    )
    return matched_df.groupBy("record_id").agg(min_capture_id)


def _record_id(hash_column: str, record_index: int) -> Column:
    """Build a version 8 UUID from the fetch hash and the record's index within the capture."""
    spans = ((1, 8), (9, 4), (13, 3), (16, 3), (19, 11))
    parts = [F.substring(hash_column, start, length) for start, length in spans]
    prefixes = ["<urn:uuid:", "-", "-8", "-8", "-"]
    segments = [
        segment
        for prefix, part in zip(prefixes, parts)
        for segment in (F.lit(prefix), part)
    ]
    return F.concat(*segments, F.lit(f"{record_index}>"))


def _build_record_struct(**overrides: Column) -> Column:
    defaults = {
        **dict.fromkeys(HEADER_FIELDS, F.lit(None).cast("string")),
        "date": F.col("date"),
        "target_uri": F.col("url"),
        "concurrent_to": F.array().cast("array<string>"),
        **dict.fromkeys(("http_head", "payload"), F.lit(None).cast("binary")),
    }
    return F.struct(
        *[value.alias(name) for name, value in (defaults | overrides).items()]
    )
