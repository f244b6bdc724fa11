"""Read and write web archives in the WARC format (ISO 28500), one row per record.

I/O uses Spark's text source and sink, so archives work on any file system that Spark supports,
use the standard commit protocol, and are streamed on read regardless of size.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from roamrank.llm.corpus import limit_arrow_batches, make_batched_text_udf
from roamrank.llm.ragged import MAX_BATCH_BYTES
from roamrank.scaling.tasks import run_concurrently
from roamrank.storage import files

# Maps column names to single-valued WARC header fields.
HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "profile": "WARC-Profile",
    "declared_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
RECORD_SCHEMA = pa.schema(
    {
        **dict.fromkeys(HEADER_FIELDS, pa.string()),
        "concurrent_to": pa.list_(pa.string()),
        "http_head": pa.binary(),
        "payload": pa.binary(),
        "archive": pa.string(),
        "is_whole": pa.bool_(),
    }
)
COMPRESSION_LEVEL = 1

_HEADER_TERMINATOR = b"\r\n\r\n"
_WARC_MAGIC = b"WARC/"
_VERSION_LINE_PATTERN = re.compile(rb"WARC/\d+\.\d+\r\n")
_GZIP_WBITS = 16 + zlib.MAX_WBITS


def payload_digest(payload: Column | str) -> Column:
    """Return the Base32-encoded SHA-1 digest of a payload, as used in WARC headers."""
    hex_chunks = F.regexp_extract_all(F.sha1(payload), F.lit(".{10}"), 0)
    digits = F.array_join(
        F.transform(hex_chunks, lambda n: F.lpad(F.conv(n, 16, 32), 8, "0")), ""
    )
    return F.translate(
        digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


def write_archives(records: DataFrame, folder: str) -> None:
    """Write each partition as one ``.warc.gz`` file in a new ``folder``, a gzip member per record.

    ``records`` has the columns of :data:`HEADER_FIELDS`, ``concurrent_to``, ``http_head`` and
    ``payload``. Null header fields are omitted, a null ``http_head`` or ``payload`` is written as
    empty, and line breaks inside a header field are percent-encoded.
    """

    def format_header(name: str, value: Column) -> Column:
        for character, escape in (("\r", "%0D"), ("\n", "%0A")):
            value = F.replace(value, F.lit(character), F.lit(escape))
        return F.concat(F.lit(f"{name}: "), value)

    block = [F.coalesce(name, F.lit(b"")) for name in ("http_head", "payload")]
    header = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        *[format_header(name, F.col(column)) for column, name in HEADER_FIELDS.items()],
        F.transform(
            "concurrent_to",
            lambda record_id: format_header("WARC-Concurrent-To", record_id),
        ),
        format_header("Content-Length", sum(map(F.length, block)).cast("string")),
    )
    record = F.concat(
        header.cast("binary"),
        F.lit(_HEADER_TERMINATOR),
        *block,
        F.lit(_HEADER_TERMINATOR),
    )
    members = records.select(
        make_batched_text_udf(_gzip_members, "binary")(record).cast("string")
    )
    members.write.text(folder, compression="none", lineSep="\0")
    spark = records.sparkSession
    stems = [
        f"{folder}/{n[:-4]}"
        for n in files.list_names(spark, folder)
        if n.endswith(".txt")
    ]
    run_concurrently(
        spark,
        lambda stem: files.rename(spark, f"{stem}.txt", f"{stem}.warc.gz"),
        stems,
        8,
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read ``.warc.gz`` or ``.warc`` files into a DataFrame with :data:`RECORD_SCHEMA`.

    The block of an HTTP record is split after its blank line into ``http_head`` and ``payload``;
    any other block is all payload. A truncated record, or one with an invalid header or length,
    is returned with the available data and ``is_whole`` set to false.

    A compressed file is read by one task. An uncompressed one is split at lines that start a
    record, so a split may fall inside a nested archive, leaving the outer record truncated.
    """
    limit_arrow_batches(spark)
    fragments = spark.read.text(path, lineSep=f"\n{_WARC_MAGIC.decode()}").selectExpr(
        "_metadata.file_path", "_metadata.file_block_start", "binary(value)"
    )
    return fragments.mapInArrow(_parse_fragments, from_arrow_schema(RECORD_SCHEMA))


def _gzip_members(records: pa.Array) -> pa.Array:
    """Gzip each record and drop the trailing zero byte, which the sink's line separator restores.

    That byte is the most significant byte of the uncompressed length. It can be nonzero for records
    of 16 MB or more, in which case an empty gzip member is appended to supply the zero.
    """
    members = []
    for record in records.to_pylist():
        member = _gzip(record)
        members.append((member + _gzip(b"") if member[-1] else member)[:-1])
    return pa.array(members, pa.binary())


def _gzip(content: bytes) -> bytes:
    compressor = zlib.compressobj(COMPRESSION_LEVEL, wbits=_GZIP_WBITS)
    return compressor.compress(content) + compressor.flush()


def _parse_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    buffer, buffered_bytes = [], 0
    for (archive, split_start), split_rows in groupby(rows, itemgetter(0, 1)):
        fragments = (
            _WARC_MAGIC + row[2] if split_start or index else row[2]
            for index, row in enumerate(split_rows)
        )
        for record in _parse_records(fragments):
            buffer.append({**record, "archive": archive})
            buffered_bytes += len(record["payload"]) + 1_000
            if buffered_bytes > MAX_BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)
                buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)


def _parse_records(fragments: Iterable[bytes]) -> Iterator[dict]:
    """Parse records from a file split at every line that starts with ``WARC/``.

    ``Content-Length`` determines where a record ends, so a payload may contain such lines too.
    """
    fragments = iter(fragments)
    for fragment in filter(bytes.strip, fragments):
        header, separator, body = fragment.partition(_HEADER_TERMINATOR)
        if not (_VERSION_LINE_PATTERN.match(fragment) and separator):
            yield {"concurrent_to": [], "payload": fragment, "is_whole": False}
            continue
        record, length = _parse_header(header)
        parts, size = [body], len(body)
        while (
            length is not None
            and size < length
            and (next_fragment := next(fragments, None))
        ):
            parts.append(next_fragment)
            size += 1 + len(next_fragment)
        block = b"\n".join(parts)[:length]
        record["is_whole"] = len(block) == length
        if (record["content_type"] or "").lower().startswith("application/http"):
            http_head, separator, block = block.partition(_HEADER_TERMINATOR)
            record["http_head"] = http_head + separator
        yield {**record, "payload": block}


def _parse_header(header: bytes) -> tuple[dict, int | None]:
    """Return the header fields, matched case-insensitively, and the content length if valid."""
    unfolded = re.sub(r"\r\n[ \t]+", " ", header.decode("utf-8", "replace"))
    fields = [line.partition(":") for line in unfolded.split("\r\n")[1:]]
    fields = [(name.lower(), value.strip(" \t")) for name, _, value in fields]
    values = dict(fields)
    record = {
        column: values.get(name.lower()) for column, name in HEADER_FIELDS.items()
    }
    record["concurrent_to"] = [
        value for name, value in fields if name == "warc-concurrent-to"
    ]
    length = values.get("content-length", "")
    return record, int(length) if re.fullmatch("[0-9]{1,18}", length) else None
