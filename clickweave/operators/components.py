"""Connected components by hooking and pointer jumping.

In each iteration, every node with a smaller neighbour takes the smallest one as its parent, the resulting trees are
contracted into their roots, and the edges are remapped. A node with neither a parent nor children has a smaller
neighbour in the next iteration, so the node count halves every two iterations. Converged components drop out, and
high-degree nodes need no special handling because parents are chosen by an ordinary aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, least

from clickweave.operators.lookups import null_safe_join
from clickweave.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for each node that has an edge (``a``, ``b``) to another node.

    The component id is the smallest node in the component.
    """
    edges = materialize(_normalize_edges(edges), "edges")
    components = edges.limit(0).toDF("node", "component")
    while not edges.isEmpty():
        roots = find_tree_roots(
            materialize(edges.groupBy("b").agg(F.min("a")), "hooks")
        )
        edges = materialize(
            _normalize_edges(_remap_nodes(_remap_nodes(edges, roots, "a"), roots, "b")),
            "edges",
        )
        components = _remap_nodes(components, roots, "component").union(roots)
    components = materialize(components, "components")
    return components.union(
        components.select("component").distinct().select("component", "component")
    )


def find_tree_roots(parents: DataFrame) -> DataFrame:
    """Return ``node`` and ``root`` for each (node, parent) row of a materialized forest.

    Each pointer-jumping iteration halves the tree depth.
    """
    ancestors = parents.toDF("node", "root")
    while True:
        joined = materialize(
            null_safe_join(ancestors, ancestors.toDF("root", "further"), ["root"]),
            "jumps",
        )
        if joined.filter(isnotnull("further")).isEmpty():
            return ancestors
        ancestors = joined.select("node", coalesce("further", "root").alias("root"))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return ordered.filter(col("a") != col("b")).distinct()


def _remap_nodes(df: DataFrame, node_mapping: DataFrame, column: str) -> DataFrame:
    joined = null_safe_join(df, node_mapping.toDF(column, "_target"), [column])
    return joined.withColumn(column, coalesce("_target", column)).drop("_target")
