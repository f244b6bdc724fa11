"""Queries on empty tables must return no rows, or only their summary rows, and never raise."""

import pytest

from roamrank.plans import catalog
from roamrank.sources import schemas
from tests.support import make_table_from_dicts, started_together

SUMMARY_ROW_COUNTS = {
    "approx_pair_distance_shares": 8,
    "baseline_rmse": 1,
    "factor_model_tuning": 6,
    "mean_rating": 1,
    "product_rating_report": 1,
    "recommender_evaluation": 1,
    "recommender_ranking_evaluation": 1,
    "run_all_reports": 8,
    "trip_distance_report": 1,
}


@pytest.fixture(scope="module")
def results(spark, request, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("empty"))
    for table in schemas.TABLES:
        make_table_from_dicts(spark, table, []).write.parquet(
            f"{data_dir}/{table}.parquet"
        )

    def run_query(name):
        return catalog.discover_queries()[name](spark, data_dir).collect()

    with started_together(request, "name", run_query) as futures:
        yield futures


@pytest.mark.parametrize("name", catalog.discover_queries())
def test_query_on_empty_tables(results, name):
    assert len(results[name].result()) == SUMMARY_ROW_COUNTS.get(name, 0)
