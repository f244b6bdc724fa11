"""Tests for CLI commands that have no reference SQL query. The fetched pages are synthetic."""

from roamrank.llm import captures, warc
from roamrank.llm.__main__ import main
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, get_shingles
from tests.support import assert_rows_equal

FETCH_SCHEMA = (
    "fetch_id long, url string, date string, request_head binary, response_head binary,"
    " payload binary, metadata binary"
)


def test_document_fingerprints_counts_shingles_exactly_for_short_texts(
    spark, tmp_path, output
):
    rows = list(enumerate([*EDGE_CASE_TEXTS, "a b c d e f g"]))
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    main(["document_fingerprints", str(tmp_path), output])
    actual = spark.read.parquet(output).selectExpr(
        "doc_id", "size(fingerprint)", "n_shingles"
    )
    shingle_counts = [len(get_shingles(text)) for _, text in rows]
    assert_rows_equal(
        actual, [(n, count, float(count)) for n, count in enumerate(shingle_counts)]
    )


def test_archived_captures_reads_warc_folder(spark, tmp_path, output):
    http_headers = b"GET / HTTP/1.1\r\n\r\n", b"HTTP/1.1 200 OK\r\n\r\n"
    fetches = [
        (n, f"http://{n}.test/", "2024-05-01T00:00:00Z", *http_headers, payload, b"")
        for n, payload in enumerate([b"one", b"two", b"one"])
    ]
    crawl_dir = tmp_path / "crawl"
    records = captures.build_capture_records(
        spark.createDataFrame(fetches, FETCH_SCHEMA)
    )
    warc.write_archives(records, str(crawl_dir))
    main(["archived_captures", str(crawl_dir), output])
    actual = spark.read.parquet(output).select(
        "request.target_uri", "response.record_type"
    )
    record_types = "response", "response", "revisit"
    assert_rows_equal(
        actual, [(f"http://{n}.test/", kind) for n, kind in enumerate(record_types)]
    )
