"""All URLs and archives in this module are synthetic, and some are intentionally corrupted."""

import base64
import gzip
import hashlib
import random
import zlib
from pathlib import Path

import pytest

from roamrank.llm import captures, warc
from tests.llm.support import add_conflicting_columns
from tests.support import assert_rows_equal, settings

FETCH_SCHEMA = (
    "fetch_id long, url string, payload binary, date string, request_head binary,"
    " response_head binary, metadata binary"
)
LINKED_RECORD_SCHEMA = "record_id string, record_type string, concurrent_to array<string>, target_uri string"


def make_fetches_df(spark, rows):
    common_fields = (
        "2024-01-01T00:00:00Z",
        b"GET / HTTP/1.1\r\n\r\n",
        b"HTTP/1.1 200 OK\r\n\r\n",
    )
    full_rows = [(*row, *common_fields, f"id: {row[0]}".encode()) for row in rows]
    return add_conflicting_columns(
        spark.createDataFrame(full_rows, FETCH_SCHEMA).coalesce(2)
    )


def make_warc_record(record_id, block, length=None):
    content_length = len(block) if length is None else length
    headers = f"warc-type: resource\r\nWARC-Record-ID:\r\n {record_id}\r\nContent-Length: {content_length}"
    return f"WARC/1.0\r\n{headers}\r\n\r\n".encode() + block + b"\r\n\r\n"


def test_fetches_round_trip_through_archives(spark, output, any_size):
    nested_warc = b"\r\n\r\n" + make_warc_record("inner", b"x") * 2 + b"\nWARC/"
    payloads = [
        b"same",
        None,
        b"",
        b"same",
        nested_warc,
        random.Random(1).randbytes(200_000),
    ]
    payloads += [bytes(2**24), b"\n", b"same"]
    rows = [(n, f"x://{n}", payload) for n, payload in enumerate(payloads)]
    rows += [(None, None, b"same"), (9, "x://a\r\nWARC-Type: b", b"end\r\n"), rows[3]]
    warc.write_archives(
        captures.build_capture_records(make_fetches_df(spark, rows)), output
    )
    records_df = warc.read_records(spark, output)
    actual = captures.resolve_revisits(captures.assemble_captures(records_df)).collect()

    captures_by_metadata = {bytes(row.metadata[0].payload): row for row in actual}
    assert len(captures_by_metadata) == len(actual) and sum(
        row.copies for row in actual
    ) == len(rows)
    for fetch_id, url, payload in rows:
        capture = captures_by_metadata[f"id: {fetch_id}".encode()]
        original_id = {b"same": 0, b"": 1}.get(payload, fetch_id)
        original = capture.original or capture
        assert capture.target_uri == (url and url.replace("\r\n", "%0D%0A"))
        assert (
            capture.request.http_head == b"GET / HTTP/1.1\r\n\r\n"
            and capture.response.is_whole
        )
        assert capture.response.record_type == (
            "response" if original_id == fetch_id else "revisit"
        )
        assert original.metadata[0].payload == f"id: {original_id}".encode()
        assert original.response.payload == (payload or b"")
        digest = base64.b32encode(hashlib.sha1(payload or b"").digest()).decode()
        assert capture.response.declared_digest == f"sha1:{digest}"


def test_each_record_is_a_gzip_member_and_small_payloads_are_never_revisits(
    spark, output
):
    rows = [
        (1, "x://", b"ab"),
        (2, "x://", b"ab"),
        (3, "x://", b"abc"),
        (4, "x://", b"abc"),
    ]
    warc.write_archives(
        captures.build_capture_records(make_fetches_df(spark, rows), 3), output
    )
    members = []
    for remaining in map(Path.read_bytes, Path(output).glob("part-*.warc.gz")):
        while remaining:
            decompressor = zlib.decompressobj(31)
            members.append(decompressor.decompress(remaining))
            assert decompressor.eof
            remaining = decompressor.unused_data
    assert len(members) == 12 and all(
        member.startswith(b"WARC/1.1\r\n") for member in members
    )
    assert sum(b"WARC-Type: revisit" in member for member in members) == 1


@pytest.mark.parametrize(
    "name, pack", [("a.warc", bytes), ("a.warc.gz", gzip.compress)]
)
def test_reads_third_party_and_corrupted_archives(spark, tmp_path, name, pack):
    content = b"junk\n" + b"".join(
        make_warc_record(str(n), b"\xff" * n) for n in range(200)
    )
    content += (
        make_warc_record("no length", b"a", "?")
        + make_warc_record("cut", b"abc", 99)[:-4]
    )
    (tmp_path / name).write_bytes(pack(content))
    expected = [(str(n), b"\xff" * n, True) for n in range(200)]
    expected += [
        (None, b"junk", False),
        ("no length", b"a\r\n\r", False),
        ("cut", b"abc", False),
    ]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        actual_df = warc.read_records(spark, str(tmp_path)).select(
            "record_id", "payload", "is_whole"
        )
        assert_rows_equal(actual_df, expected)


def test_concurrent_records_are_linked_in_either_direction(spark):
    rows = [
        ("a", "response", None),
        ("a1", "request", ["a"]),
        ("a2", "request", ["a"]),
        ("a3", "metadata", ["a1"]),
        ("a4", "metadata", ["b", "a", None]),
        ("b", "revisit", ["b1"]),
        ("b1", "request", []),
        ("b2", "metadata", ["b1"]),
        ("b2", "metadata", ["b1"]),
        ("c", "resource", ["lost"]),
        ("c1", "metadata", ["lost"]),
        ("d1", "request", ["nowhere"]),
        ("e", "warcinfo", []),
        (None, "response", ["a1"]),
    ]
    records_df = add_conflicting_columns(
        spark.createDataFrame([(*row, row[0]) for row in rows], LINKED_RECORD_SCHEMA)
    )
    actual_df = captures.assemble_captures(records_df).select(
        "target_uri", "request.record_id", "response.record_id", "metadata.record_id"
    )
    expected = [
        ("a", "a1", "a", ["a3", "a4"]),
        ("b", "b1", "b", ["b2"]),
        ("c", None, "c", ["c1"]),
    ]
    assert_rows_equal(
        actual_df, [*expected, ("a2", "a2", None, []), ("d1", "d1", None, [])]
    )


def test_empty_input_produces_no_captures(spark, output):
    warc.write_archives(
        captures.build_capture_records(make_fetches_df(spark, [])), output
    )
    assert captures.assemble_captures(warc.read_records(spark, output)).collect() == []
