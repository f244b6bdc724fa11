from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from roamrank.operators import (
    cosine_join,
    cosine_search,
    kernels,
    point_index,
    recommendations,
)
from roamrank.scaling import joins, ordered
from roamrank.session import build_session
from tests.support import settings


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a local session in a DST time zone. Results must not depend on the time zone."""
    session = build_session(
        "roamrank-tests",
        {
            # Retry failed tasks, as on a cluster.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark, monkeypatch) -> Iterator[None]:
    """Lower all size thresholds so that small test data exercises the large-input code paths."""
    for module, limits in {
        joins: {"ROWS_PER_SALT": 20, "ROWS_PER_TILE": 10, "FILTER_CELLS": 2},
        ordered: {"COPIES_PER_PIECE": 4, "MIN_ROWS_PER_PIECE": 1},
        point_index: {"FANOUT": 6, "STRETCH": 16},
        cosine_join: {
            "MAX_TILE_WORK": 400,
            "POSTINGS_PER_CHUNK": 8,
            "COPIES_PER_TASK": 5,
            "MAX_BLOCK_ENTRIES": 40,
        },
        cosine_search: {"BLOCK_SIZE": 24, "ENTRIES_PER_CHUNK": 5},
        kernels: {"DENSE_STEP": 7, "SPARSE_STEP": 9},
        recommendations: {"MOVIES_PER_SHELF": 6, "USERS_PER_TILE": 15},
    }.items():
        for name, value in limits.items():
            monkeypatch.setattr(module, name, value)
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "4",
    }
    with settings(spark, conf_overrides):
        yield


@pytest.fixture(params=["small", "large"])
def any_size(request) -> None:
    """Run a test on both the small-input and large-input code paths."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")
