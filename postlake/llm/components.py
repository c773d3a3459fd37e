"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.llm.workspace import Workspace


def find_component_roots(workspace: Workspace, input_edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node of the graph with edges ``(a, b)``.

    A component's root is its minimum node. Each iteration keeps only a node's minimum parent, links
    its other parents to that one, and replaces parents with grandparents (pointer jumping), until
    every component is a star. Adjacency lists are never collected.
    """
    edges = input_edges.filter("a <> b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS parent"
    )
    edges, changed = workspace.save_observing(edges.distinct(), "count(*)")
    while changed:
        min_parents = workspace.save(
            edges.groupBy("node").agg(F.min("parent").alias("least"))
        )
        relinked_edges = (
            edges.join(min_parents, "node")
            .filter("parent <> least")
            .selectExpr("parent AS node", "least AS parent", "true AS moved")
        )
        grandparents = min_parents.selectExpr("node AS least", "least AS grandparent")
        shortcut_edges = min_parents.join(grandparents, "least", "left").selectExpr(
            "node",
            "coalesce(grandparent, least) AS parent",
            "grandparent IS NOT NULL AS moved",
        )
        grouped = relinked_edges.union(shortcut_edges).groupBy("node", "parent")
        edges, changed = workspace.save_observing(
            grouped.agg(F.max("moved").alias("moved")), "any(moved)"
        )
    return edges.selectExpr("node", "parent AS root")
