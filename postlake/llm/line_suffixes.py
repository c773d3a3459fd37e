"""Repeated-run detection using a distributed suffix array over sequences of line ids.

Prefix doubling (Manber and Myers, 1993) assigns order-preserving ids ("names") to increasingly long
prefixes until all suffixes are sorted. The name tables then give the longest common prefix (LCP) of
adjacent suffixes, and a traversal of the LCP intervals (Abouelhoda, Kurtz and Ohlebusch, 2004)
finds each suffix's longest match with an earlier one. Identical suffixes are deduplicated, so a
passage with a billion copies needs no more entries than one with two.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlake.llm.workspace import Workspace

# Doubling concatenates two keys without a shuffle. Sorting needs one, so it is deferred until a
# key holds 8 names.
_DOUBLINGS_PER_SORT = 3
_NAMES_PER_KEY = 2**_DOUBLINGS_PER_SORT
_BLOCKS_PER_MERGE = 256


def find_longest_earlier_runs(
    workspace: Workspace, lines: DataFrame, max_suffix_length: int, block_size: int
) -> DataFrame:
    """For each line, find the longest run starting there that also starts at an earlier position.

    ``lines`` has ``doc``, ``line`` (line number), ``name`` (line id) and ``end`` (exclusive end of
    its suffix). No suffix may exceed ``max_suffix_length`` lines. Positions are ordered by
    ``(doc, line)``. Returns ``doc``, ``line`` and ``length``.
    """
    name_tables: list[DataFrame] = []
    suffixes = workspace.save(_extend_prefix_keys(lines, width=1))
    while (width := _NAMES_PER_KEY ** (len(name_tables) + 1)) < max_suffix_length:
        sorted_keys = suffixes.select("key").distinct().orderBy("key")
        name_tables.append(
            workspace.save(
                sorted_keys.withColumn("name", F.monotonically_increasing_id())
            )
        )
        suffixes = workspace.save(
            _extend_prefix_keys(suffixes.join(name_tables[-1], "key"), width)
        )

    position = F.struct("doc.id", "doc.variant", "line")
    distinct_suffixes = suffixes.groupBy("key").agg(F.min(position).alias("first"))
    suffix_array, n_entries = workspace.save_numbered(
        distinct_suffixes.orderBy("key"), "rank"
    )
    max_lcp = _max_lcp_with_earlier(
        workspace, _with_lcp(suffix_array, name_tables), n_entries, block_size
    )
    # The suffix array holds only first occurrences; later duplicates match over their full length.
    length = F.coalesce("shared", F.col("end") - F.col("line")).alias("length")
    return lines.join(max_lcp, position == F.col("first"), "left").select(
        "doc", "line", length
    )


def _extend_prefix_keys(prefixes: DataFrame, width: int) -> DataFrame:
    """Combine names covering ``width`` lines into the ``key`` of a prefix eight times as long."""
    run_window = Window.partitionBy("doc", "end").orderBy("line")
    keyed = prefixes.select("doc", "end", "line", F.array("name").alias("key"))
    for step in range(_DOUBLINGS_PER_SORT):
        doubled_key = F.concat("key", F.lead("key", width << step).over(run_window))
        keyed = keyed.withColumn("key", F.coalesce(doubled_key, "key"))
    return keyed


def _with_lcp(suffix_array: DataFrame, name_tables: list[DataFrame]) -> DataFrame:
    """Add each entry's ``lcp`` with its predecessor by expanding the first mismatched names."""
    previous = suffix_array.selectExpr("rank + 1 AS rank", "key AS other")
    pairs = suffix_array.join(previous, "rank", "left").withColumn(
        "lcp", F.lit(0).cast("long")
    )
    for level in range(len(name_tables), -1, -1):
        pairs = pairs.withColumn(
            "agreed", _common_prefix_length(F.col("key"), F.col("other"))
        ).selectExpr(
            "rank",
            "first",
            f"lcp + agreed * {_NAMES_PER_KEY**level}L AS lcp",
            "get(key, agreed) AS name",
            "get(other, agreed) AS other_name",
        )
        if level:
            names = name_tables[level - 1]
            other_names = names.selectExpr("name AS other_name", "key AS other")
            pairs = pairs.join(names, "name", "left").join(
                other_names, "other_name", "left"
            )
    return pairs.select("rank", "first", "lcp")


def _common_prefix_length(key: Column, other_key: Column) -> Column:
    """Count the leading names shared by two different keys; return 0 if either suffix has ended."""
    matches = F.zip_with(key, other_key, lambda left, right: left.eqNullSafe(right))
    return F.zeroifnull(F.array_position(matches, False) - 1).cast("int")


def _max_lcp_with_earlier(
    workspace: Workspace, entries: DataFrame, n_entries: int, block_size: int
) -> DataFrame:
    """Compute each suffix's maximum LCP with any earlier suffix.

    Scans the suffix array in blocks, regrouping unresolved entries into larger blocks on each pass.
    """
    pending = entries.withColumn("shared", F.lit(0).cast("long"))
    columns = pending.columns
    schema = pending.withColumn("open", F.lit(True)).schema.toNullable()
    resolved = []
    while True:
        blocks = pending.groupBy(F.expr(f"rank DIV {block_size}"))
        scanned = workspace.save(blocks.applyInArrow(_scan_lcp_block, schema))
        if block_size >= n_entries:
            return reduce(DataFrame.union, resolved, scanned).select("first", "shared")
        resolved.append(scanned.filter("NOT open"))
        pending = scanned.filter("open").select(*columns)
        block_size = block_size * _BLOCKS_PER_MERGE


def _scan_lcp_block(block: pa.Table) -> pa.Table:
    """Resolve a block's LCP intervals and flag the earliest entry of each that crosses a boundary.

    The few flagged entries stay ``open``, and each stores its LCP with the previous open entry.
    """
    block = block.sort_by("rank")
    lcp = block["lcp"].to_numpy().copy()
    position_ranks = np.argsort(
        np.lexsort([field.to_numpy() for field in reversed(block["first"].flatten())])
    )
    max_lcp = np.maximum(
        block["shared"].to_numpy(),
        _close_intervals(lcp.tolist(), position_ranks.tolist()),
    )

    left_boundary_lcp = np.minimum.accumulate(lcp)
    right_boundary_lcp = np.minimum.accumulate(
        np.append(lcp[1:], np.iinfo(np.int64).max)[::-1]
    )[::-1]
    is_open = np.maximum(left_boundary_lcp, right_boundary_lcp) > max_lcp
    lcp[is_open] = np.minimum.reduceat(
        lcp, np.append(0, np.flatnonzero(is_open)[:-1] + 1)
    )
    columns = [block["rank"], block["first"], lcp, max_lcp, is_open]
    return pa.table(columns, ["rank", "first", "lcp", "shared", "open"])


def _close_intervals(lcp: list[int], position_ranks: list[int]) -> list[int]:
    """Return, per entry, the depth of the deepest LCP interval in which it is not the earliest."""
    max_lcp = [0] * len(lcp)
    stack: list[tuple[int, int]] = []
    for entry, depth in enumerate([*lcp, 0]):
        while len(stack) > 1 and stack[-1][0] >= depth:
            (inner_depth, right), (outer_depth, left) = stack.pop(), stack.pop()
            earliest, later = (
                (left, right)
                if position_ranks[left] < position_ranks[right]
                else (right, left)
            )
            max_lcp[later] = inner_depth
            stack.append((outer_depth, earliest))
        stack.append((depth, entry))
    return max_lcp
