"""Connected components by iterative graph contraction.

In each pass, every node merges into itself or a neighbour. Choosing the minimum hash shrinks any
graph by a constant factor on average, so even a long chain takes a logarithmic number of passes
(Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). Choosing the minimum
node id collapses stars and cliques immediately, so pass 0 and every odd pass do that instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamrank.storage.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each non-isolated ``node`` to a ``component``, labelled by its smallest node id.

    ``edges`` has two columns of the same orderable type. Edge direction, duplicates, self-loops
    and edges with a null endpoint are ignored.
    """
    # Both sides of every join here come directly from a shuffle, so adaptive query execution splits
    # skewed partitions caused by a high-degree node or a giant component.
    edges = _normalize_edges(edges.toDF("a", "b"))
    merge_history = [_choose_merge_targets(edges, seed=0)]
    while True:
        for endpoint in ("a", "b"):
            joined_edges = edges.join(
                merge_history[-1].withColumnRenamed("node", endpoint), endpoint
            )
            edges = joined_edges.withColumn(endpoint, F.col("into")).drop("into")
        edges = _normalize_edges(edges)
        if edges.isEmpty():
            break
        merge_history.append(_choose_merge_targets(edges, seed=len(merge_history)))

    labels = merge_history.pop().toDF("node", "component")
    for merges in reversed(merge_history):
        labelled_merges = merges.join(
            labels.withColumnRenamed("node", "into"), "into", "left"
        )
        labels = labelled_merges.selectExpr(
            "node", "coalesce(component, into) AS component"
        )
    labels = materialize(labels) if merge_history else labels
    min_nodes = materialize(
        labels.groupBy("component").agg(F.min("node").alias("lowest"))
    )
    return labels.join(min_nodes, "component").selectExpr("node", "lowest AS component")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    valid_edges = edges.where(F.col("a") != F.col("b"))
    return materialize(
        valid_edges.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
    )


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Choose each node's merge target (``into``), either itself or a neighbour."""
    priority_sql = "0" if seed == 0 or seed % 2 else f"xxhash64({seed}, {{}})"
    sort_keys = [
        F.expr(f"struct({priority_sql.format(endpoint)} AS luck, {endpoint} AS into)")
        for endpoint in ("a", "b")
    ]
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(*sort_keys).alias("draw")
    )
    return materialize(
        candidates.groupBy("node").agg(F.min("draw")["into"].alias("into"))
    )
