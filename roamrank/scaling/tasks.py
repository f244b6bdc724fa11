"""Helpers for running NumPy code on executors and independent Spark jobs concurrently."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(
    spark: SparkSession, job: Callable, inputs: Iterable, max_workers: int
) -> list:
    """Run ``job`` on each input in a thread pool, so small stages do not leave the cluster idle.

    All jobs run to completion before the first failure, if any, is raised.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        with_session = inheritable_thread_target(spark)
        futures = [
            pool.submit(copy_context().run, with_session(job), value)
            for value in inputs
        ]
    return [future.result() for future in futures]


def register_module_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors do not need the package installed.

    Those functions must be imported by name, and may use only their own module and third-party
    packages.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
