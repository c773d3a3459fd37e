"""Exact verification of bags that share an LSH bucket, without enumerating the bucket's pairs.

A bag is an array of distinct ``items``: a shingle that occurs three times yields three items. The
weighted Jaccard similarity of two texts then equals the unweighted Jaccard similarity of their
items. Buckets of any size are verified in three exact steps:

1. Prune bags with too many unique items to be similar to any other bag.
2. Compare the remaining bags with the bucket's pivot, the bag with the highest fraction of shared
   items. This connects a large cluster of near duplicates in linear time.
3. Compare a pivot's still unconnected neighbours in bounded tiles, unless their distances from the
   pivot rule out a match. When there are many tiles, a linear pass over a subset runs first, which
   leaves little work for the full pass.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.llm.arrays import run_start_mask
from postlake.llm.components import find_component_roots
from postlake.llm.workspace import Workspace
from postlake.scaling import salted_join

# Each bag counts as at least this many items, which also limits the number of bags per tile.
_MIN_LOAD = 400
_ITEMS_PER_PRODUCT = 2048
_LOW_REPLICATION_LIMIT = 8
_RING_WIDTH = 0.05
_ROUNDING_TOLERANCE = 1e-9


def find_similar_components(
    workspace: Workspace,
    members: DataFrame,
    bags: DataFrame,
    threshold: float,
    tile_items: int,
) -> DataFrame:
    """Run ``find_component_roots`` on the graph of all similar pairs that share a bucket.

    ``members`` has ``(bucket, node)`` and ``bags`` has ``(node, items, size)``.
    """
    candidates = workspace.save(
        _with_shared_item_counts(bags).filter(F.expr("shared / size") >= threshold)
    )
    pivot_pairs = workspace.save(
        _build_pivot_pairs(workspace.save(members.join(candidates, "node")), threshold)
    )
    pivots = bags.selectExpr(
        "node AS pivot", "items AS pivot_items", "size AS pivot_size"
    )
    scored_pairs, min_similarity = workspace.save_observing(
        salted_join(pivot_pairs, pivots, ["pivot"], "inner", salt_by="node")
        .join(bags, "node")
        .withColumn("common", F.size(F.array_intersect("items", "pivot_items")))
        .selectExpr(
            "pivot",
            "typical",
            "node",
            f"greatest(size, {_MIN_LOAD}) AS load",
            "common / (size + pivot_size - common) AS similarity",
        ),
        "coalesce(min(similarity), 1)",
    )
    pivot_matches = scored_pairs.filter(F.col("similarity") >= threshold)
    edges = pivot_matches.selectExpr("node AS a", "pivot AS b")
    if min_similarity >= threshold:
        return find_component_roots(workspace, edges)

    # Bags that match the same pivot are connected, so tiling can use that pivot as their root.
    pivot_roots = pivot_matches.groupBy("node").agg(
        F.expr("max(struct(typical, pivot)).pivot AS root")
    )
    tiling = _Tiling.of(workspace, scored_pairs, pivot_roots, threshold, tile_items)
    if tiling.most_copies > _LOW_REPLICATION_LIMIT:
        roots = find_component_roots(
            workspace, edges.union(tiling.links(bags, every_tile=False))
        )
        edges = roots.toDF("a", "b")
        tiling = _Tiling.of(workspace, scored_pairs, roots, threshold, tile_items)
    return find_component_roots(
        workspace, edges.union(tiling.links(bags)) if tiling.most_copies else edges
    )


def _with_shared_item_counts(bags: DataFrame) -> DataFrame:
    """Count each bag's items that also occur in another bag, an upper bound on any overlap."""
    by_item = bags.select("node", F.explode("items").alias("item")).groupBy("item")
    unique_items = by_item.agg(
        F.min("node").alias("node"), F.count("*").alias("n")
    ).filter("n = 1")
    unique_counts = bags.select("node", "size").join(
        unique_items.groupBy("node").count(), "node", "left"
    )
    return unique_counts.selectExpr(
        "node", "size", "size - coalesce(count, 0) AS shared"
    )


def _build_pivot_pairs(members: DataFrame, threshold: float) -> DataFrame:
    """Pair each bucket's pivot with the members that might be similar to any other member."""
    bucket_stats = members.groupBy("bucket").agg(
        F.expr("max(struct(shared / size AS typical, node AS pivot)) AS best"),
        F.min("size").alias("smallest"),
    )
    similarity_upper_bound = F.expr("shared / (size + greatest(smallest - shared, 0))")
    members_with_stats = salted_join(
        members, bucket_stats, ["bucket"], "inner", salt_by="node"
    )
    candidates = members_with_stats.filter("node <> best.pivot").filter(
        similarity_upper_bound >= threshold
    )
    return candidates.select("best.*", "node").distinct()


@dataclass(frozen=True)
class _Tiling:
    """Plan for the remaining comparisons: cells are hashed into blocks, and a tile is a block pair.

    ``most_copies`` is the maximum replication factor of any cell pair, or 0 if no pairs remain.
    """

    neighbours: DataFrame
    pairs: DataFrame
    most_copies: int
    threshold: float

    @classmethod
    def of(
        cls,
        workspace: Workspace,
        scored_pairs: DataFrame,
        roots: DataFrame,
        threshold: float,
        tile_items: int,
    ) -> _Tiling:
        neighbours = _assign_cells(workspace, scored_pairs, roots, tile_items)
        cell_pairs = _find_candidate_cell_pairs(neighbours, threshold, tile_items)
        cell_pairs, max_replication = workspace.save_observing(
            cell_pairs, "max(least(blocks, other_blocks))"
        )
        return cls(neighbours, cell_pairs, max_replication or 0, threshold)

    def links(self, bags: DataFrame, every_tile: bool = True) -> DataFrame:
        """Compare the bags in each tile and return edges ``(a, b)`` that connect similar bags.

        If ``every_tile`` is false, each block of a pair's larger cell is compared with only one
        block of the smaller cell.
        """
        threshold = self.threshold
        subset_range = "number, greatest(blocks, other_blocks) - 1, blocks"
        paired_blocks = f"explode(sequence({'0, other_blocks - 1' if every_tile else subset_range})) AS n"

        def compare_tile(tile: pa.Table) -> pa.Table:
            return _find_edges_in_tile(tile, threshold)

        tiles = (
            salted_join(
                self.neighbours, self.pairs, ["pivot", "cell"], "inner", salt_by="node"
            )
            .join(bags, "node")
            .withColumn("number", F.pmod(F.xxhash64("node"), "blocks"))
            .selectExpr("*", paired_blocks)
            .selectExpr(
                "pivot",
                "node",
                "items",
                "array_append(cell, number) AS block",
                "array_sort(array(block, array_append(other_cell, n % other_blocks))) AS tile",
                "block = tile[0] AS on_left",
                "block = tile[1] AS on_right",
            )
        )
        return tiles.groupBy("pivot", "tile").applyInArrow(
            compare_tile, "a long, b long"
        )


def _assign_cells(
    workspace: Workspace, scored_pairs: DataFrame, roots: DataFrame, tile_items: int
) -> DataFrame:
    """Assign each neighbour of a pivot its component's ``root`` and a ``cell``.

    A component whose load exceeds ``tile_items`` gets dedicated cells, binned by similarity to the
    pivot. All other neighbours share one cell.
    """
    neighbours = scored_pairs.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    neighbours = workspace.save(neighbours)
    component_loads = neighbours.groupBy("pivot", "root").agg(
        F.sum("load").alias("crowd")
    )
    component_loads = component_loads.filter(F.col("crowd") > tile_items)
    cell_expr = f"if(crowd IS NULL, array(), array(root, floor(similarity / {_RING_WIDTH}D))) AS cell"
    with_loads = salted_join(
        neighbours, component_loads, ["pivot", "root"], "left", salt_by="node"
    )
    return workspace.save(with_loads.selectExpr(*neighbours.columns, cell_expr))


def _find_candidate_cell_pairs(
    neighbours: DataFrame, threshold: float, tile_items: int
) -> DataFrame:
    """Return each pivot's cell pairs, in both orders, that could produce a new edge.

    Pairs entirely within one component are skipped. The rest are pruned by the triangle inequality:
    Jaccard distance is a metric, so two similar bags differ in their similarity to the pivot by at
    most ``1 - threshold``.
    """
    cells = neighbours.groupBy("pivot", "cell").agg(
        F.expr(f"ceil(sum(load) / {tile_items}) AS blocks"),
        F.expr("if(min(root) = max(root), min(root), NULL) AS only_root"),
        F.min("similarity").alias("least"),
        F.max("similarity").alias("most"),
    )
    similarity_gap = F.expr("greatest(least - other.most, other.least - most)")
    return (
        cells.join(cells.selectExpr("pivot", "struct(*) AS other"), "pivot")
        .filter("(only_root = other.only_root) IS NOT TRUE")
        .filter(similarity_gap <= 1 - threshold + _ROUNDING_TOLERANCE)
        .selectExpr(
            "pivot",
            "cell",
            "blocks",
            "other.cell other_cell",
            "other.blocks other_blocks",
        )
    )


def _find_edges_in_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Compare two blocks of bags and return at most one edge per bag, preserving connectivity."""
    left = tile.filter(tile["on_left"])
    right = tile.filter(tile["on_right"])
    bags = left["items"].combine_chunks(), right["items"].combine_chunks()
    overlaps = _count_overlaps(*bags)
    size_sums = np.add.outer(*(side.value_lengths().to_numpy() for side in bags))
    rows, columns = np.nonzero(overlaps / (size_sums - overlaps) >= threshold)

    nodes = np.concatenate([left["node"].to_numpy(), right["node"].to_numpy()])
    roots = np.arange(len(nodes))
    edges = np.stack([rows, columns + len(left)])
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_non_root = nodes != nodes[roots]
    return pa.table({"a": nodes[is_non_root], "b": nodes[roots][is_non_root]})


def _count_overlaps(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Compute the intersection size of each left/right pair by multiplying incidence matrices."""
    postings = []
    for side in (left, right):
        items = side.flatten().to_numpy()
        order = np.argsort(items)
        postings.append(
            (items[order], side.value_parent_indices().to_numpy()[order], len(side))
        )
    common_items = np.intersect1d(
        *(items[run_start_mask(items)] for items, _, _ in postings), True
    )

    def build_incidence_matrix(
        chunk: np.ndarray, items: np.ndarray, rows: np.ndarray, n_bags: int
    ) -> np.ndarray:
        item_range = slice(
            np.searchsorted(items, chunk[0]), np.searchsorted(items, chunk[-1], "right")
        )
        columns = np.searchsorted(chunk, items[item_range])
        is_match = chunk[columns] == items[item_range]
        matrix = np.zeros((n_bags, len(chunk)), np.float32)
        matrix[rows[item_range][is_match], columns[is_match]] = 1
        return matrix

    overlaps = np.zeros((len(left), len(right)))
    for start in range(0, len(common_items), _ITEMS_PER_PRODUCT):
        chunk = common_items[start : start + _ITEMS_PER_PRODUCT]
        overlaps += (
            build_incidence_matrix(chunk, *postings[0])
            @ build_incidence_matrix(chunk, *postings[1]).T
        )
    return overlaps
