"""Scratch space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import atexit
import functools
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from roamrank.storage.files import ManagedFolder

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder. Only local sessions fall back to a temporary one if unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="roamrank-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


@functools.lru_cache(maxsize=8)
def _get_session_folder(spark: SparkSession) -> str:
    folder = ManagedFolder(spark, get_checkpoint_folder(spark), "scratch")
    folder.remove_at_exit()
    return folder.path


def allocate_scratch_folder(spark: SparkSession, prefix: str = "output") -> str:
    """Return a unique path that is cleaned up when the session or the enclosing scope ends."""
    return f"{_scope.get() or _get_session_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit, so it does not accumulate in long-running jobs."""
    with ManagedFolder(spark, get_checkpoint_folder(spark), "scratch") as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back, so it is computed only once.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, it also enables
    downstream column pruning and gives the planner accurate size statistics.
    """
    spark = df.sparkSession
    folder = allocate_scratch_folder(spark, "table")
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
