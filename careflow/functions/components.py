"""Connected components of a graph held as a table of edges, by repeated contraction."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _downward(edges: DataFrame) -> DataFrame:
    """Distinct edges (a, b) with a > b; loops and nulls drop out."""
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()


def connected_components(edges: DataFrame, checkpoint: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(v, label) for every vertex that has an edge (a, b): label is the smallest vertex it can reach.

    Each pass hooks every vertex to its smallest lower neighbour, follows those hooks to their
    ends, and goes on with the edges between the ends, until none is left.  Vertices only ever
    hook to lower ones, so the ends are the smallest vertices.  ``checkpoint`` materialises a
    DataFrame outside its lineage; all steps are joins and grouped minima on shuffled keys.
    """
    graph = checkpoint(_downward(edges))
    labels = None
    while not graph.isEmpty():
        hooks = checkpoint(graph.groupBy(F.col("a").alias("v")).agg(F.min("b").alias("label")))
        while True:
            onward = hooks.select(F.col("v").alias("label"), F.col("label").alias("_next"))
            if hooks.join(onward, "label", "left_semi").isEmpty():
                break
            hooks = checkpoint(hooks.join(onward, "label", "left")
                               .select("v", F.coalesce("_next", "label").alias("label")))
        graph = checkpoint(_downward(_moved(_moved(graph, hooks, "a"), hooks, "b")))
        if labels is None:
            labels = hooks
        else:
            labels = checkpoint(_moved(labels, hooks, "label").unionByName(hooks))
    if labels is None:
        return graph.select(F.col("a").alias("v"), F.col("b").alias("label"))
    ends = labels.select(F.col("label").alias("v"), "label").distinct()
    return labels.unionByName(ends)


def _moved(df: DataFrame, hooks: DataFrame, column: str) -> DataFrame:
    to = hooks.select(F.col("v").alias(column), F.col("label").alias("_to"))
    return df.join(to, column, "left").withColumn(column, F.coalesce("_to", column)).drop("_to")
