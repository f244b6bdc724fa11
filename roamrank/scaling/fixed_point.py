"""Fixed-point iteration for a linear update of a distributed vector.

Plain iteration can take a hundred passes over the data. Anderson acceleration instead continues
from the combination of recent iterates that minimizes the residual (Walker and Ni, 2011), which
takes about a quarter as many. Only the residuals' inner products are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamrank.storage.scratch import materialize

HISTORY_SIZE = 6


def solve_fixed_point(
    initial_vector: DataFrame,
    update: Callable[[DataFrame], DataFrame],
    tolerance: float,
    max_steps: int = 200,
) -> DataFrame:
    """Return the fixed point of the contraction mapping ``update``.

    Vectors have a key as their first column and a ``value``; ``update`` must return every key.
    Iteration stops when no value changes by more than ``tolerance``, which is relative for
    magnitudes above 1 and absolute otherwise.
    """
    key = initial_vector.columns[0]
    empty_array = F.array().cast("array<double>")
    state = initial_vector.select(
        key, "value", empty_array.alias("results"), empty_array.alias("changes")
    )
    for step in range(1, max_steps + 1):
        updated = update(state.select(key, "value")).withColumnRenamed(
            "value", "result"
        )
        state = materialize(
            updated.join(state, key).selectExpr(
                key,
                f"slice(array_prepend(results, result), 1, {HISTORY_SIZE}) AS results",
                f"slice(array_prepend(changes, result - value), 1, {HISTORY_SIZE}) AS changes",
            )
        )
        indices = range(min(step, HISTORY_SIZE))
        max_residual, *inner_products = state.selectExpr(
            "max(abs(changes[0]) / greatest(abs(results[0]), 1))",
            *[f"sum(changes[{i}] * changes[{j}])" for i in indices for j in indices],
        ).collect()[0]
        if max_residual is None or max_residual <= tolerance:
            return state.selectExpr(key, "results[0] AS value")
        weights = _solve_mixing_weights(
            np.reshape(inner_products, (len(indices), len(indices)))
        )
        state = state.withColumn(
            "value", sum(F.col("results")[i] * weights[i] for i in indices)
        )
    raise RuntimeError(
        f"values still moved by {max_residual:g} after {max_steps} steps"
    )


def _solve_mixing_weights(gram_matrix: np.ndarray) -> list[float]:
    """Solve for weights that sum to 1 and minimize the norm of the combined residual."""
    norms = np.sqrt(np.diag(gram_matrix))
    cosines = gram_matrix / np.outer(norms, norms) + 1e-12 * np.eye(len(norms))
    weights = np.linalg.solve(cosines, 1 / norms) / norms
    return (weights / weights.sum()).tolist()
