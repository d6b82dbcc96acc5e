"""Distributed connected components using hooking and pointer jumping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorgauge.sources.scratch import materialize


def merge_components(roots: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the components connected by ``edges`` (one, other) between their current roots.

    ``roots`` and the result have a (node, root) row for every node except the smallest in each
    component. No component is ever collected into a single task, and the number of components with
    remaining edges at least halves every two iterations.
    """
    while not (edges := materialize(edges.filter("one != other").distinct())).isEmpty():
        parents = edges.groupBy(F.greatest("one", "other").alias("node")).agg(
            F.min(F.least("one", "other")).alias("root")
        )
        parents = _compress_paths(materialize(parents))
        roots = materialize(
            replace_with_root(roots, "root", parents).unionByName(parents)
        )
        edges = replace_with_root(
            replace_with_root(edges, "one", parents), "other", parents
        )
    return roots


def replace_with_root(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace the node in ``column`` with its root."""
    root_lookup = roots.select(
        F.col("node").alias(column), F.col("root").alias("_root")
    )
    joined = df.join(root_lookup, column, "left")
    return joined.withColumn(column, F.coalesce("_root", column)).select(df.columns)


def _compress_paths(parents: DataFrame) -> DataFrame:
    """Apply pointer jumping until every node in the forest points directly to its root."""
    while True:
        children = parents.select(F.col("node").alias("root"))
        if parents.join(children, "root", "left_semi").isEmpty():
            return parents
        parents = materialize(replace_with_root(parents, "root", parents))
