"""The ready-made queries on the sample tables with some values blanked, against DuckDB."""

import zlib

import duckdb
import pytest

from roamrank.llm import queries, queries_sql
from roamrank.llm.__main__ import main
from tests.support import (
    SPARK_TYPES,
    assert_rows_equal,
    get_sample_dir,
    started_together,
)

SQL_BY_QUERY = {
    queries.source_mix: queries_sql.SOURCE_SIZES,
    queries.repeated_passages: queries_sql.REPEATED_PASSAGES,
    queries.language_model_scores: queries_sql.UNIGRAM_SCORES,
    queries.near_duplicate_classes: queries_sql.NEAR_DUPLICATE_CLASSES,
    queries.url_verdicts: queries_sql.MATCHING_URL_RULES,
    queries.quality_verdicts: queries_sql.QUALITY_MEASURES,
}


@pytest.fixture(scope="module")
def checks(spark, request, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    for table, key, column in (
        ("documents", "doc_id", "text"),
        ("pages", "page_id", "url"),
    ):
        blanked = f"CASE {key} % 97 WHEN 1 THEN NULL WHEN 2 THEN '' ELSE {column} END AS {column}"
        rows = duckdb.sql(
            f"SELECT * REPLACE ({blanked}) FROM '{get_sample_dir()}/{table}.parquet'"
        )
        rows.write_parquet(f"{folder}/{table}.parquet")

    def check(query):
        main([query.__name__, str(folder), f"{folder}/{query.__name__}"])
        with duckdb.connect() as connection:
            connection.create_function(
                "crc32", lambda s: zlib.crc32(s.encode()), [str], int
            )
            for table in ("documents", "pages"):
                connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
            expected = connection.sql(SQL_BY_QUERY[query])
            found = spark.read.parquet(f"{folder}/{query.__name__}").select(
                expected.columns
            )
            types = [SPARK_TYPES[str(kind)] for kind in expected.types]
            assert found.dtypes == list(zip(expected.columns, types))
            assert_rows_equal(found, expected.fetchall())

    with started_together(request, "query", check) as running:
        yield running


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_its_sql(checks, query):
    checks[query].result()
