"""Registry of predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from roamrank.plans import (
    genres,
    loads,
    models,
    places,
    products,
    reports,
    similarity,
    stations,
    streams,
    trips,
    zones,
)

QUERY_MODULES = (
    reports,
    loads,
    places,
    trips,
    stations,
    zones,
    products,
    genres,
    similarity,
    models,
    streams,
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``QUERY_MODULES``, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
