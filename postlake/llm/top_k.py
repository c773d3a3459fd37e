"""Exact top-k search by inner product, pruned with segment statistics (Hwang, Han and Ahn, 2012).

Split two vectors into segments of ``n`` components. Their squared distance is at least the sum over
the segments of ``n * ((mean - mean') ** 2 + (std - std') ** 2)``, and shorter segments give a
tighter bound. Since ``2 * x.y = |x| ** 2 + |y| ** 2 - distance ** 2``, each lower bound on the
distance gives an upper bound on the score. A candidate is scored only if its upper bound reaches
the query's current k-th best score at every level.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from postlake.llm.arrays import positions_in_runs
from postlake.scaling import hash_bucket, top_k_per_group

_PAIRS_PER_BATCH = 1 << 18
# Below this fraction of unpruned pairs, gathering them is cheaper than a dense matrix product.
_SPARSE_THRESHOLD = 1 / 32
# Tolerance for rounding error in a bound, relative to the product of the two norms.
_BOUND_TOLERANCE = 1e-9


def exact_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    exclude_self: bool = True,
    block_rows: int = 8192,
) -> DataFrame:
    """Return each query's top ``k`` inner products: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs have ``vec_id`` and an array ``embedding``; other columns are ignored. Ties go to
    the smaller id. If both embeddings are integral, scores are 64-bit integers that saturate on
    overflow. Either input may be of any size: a task holds about ``block_rows`` rows of each.

    A row is skipped if its id or vector is null, or a component is null or not finite. Shorter
    vectors are zero-padded. Duplicate candidate rows are ranked separately, while queries are
    deduplicated by id, keeping the greatest vector. With ``exclude_self``, a query never matches a
    candidate with the same id. An empty input returns no rows.
    """
    if k < 1 or block_rows < 1:
        raise ValueError("k and block_rows must be positive")
    element_types = (
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    )
    kind = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    query_df = (
        _filter_valid_vectors(queries, kind)
        .groupBy("id")
        .agg(F.max("vector").alias("vector"))
    )
    candidate_df = _limit_duplicates(_filter_valid_vectors(candidates, kind), k)
    query_blocks, candidate_blocks = (
        max(math.ceil(df.count() / block_rows), 1) for df in (queries, candidates)
    )

    def group_by_tile(
        df: DataFrame, block_col: str, n_blocks: int, other_col: str, n_other: int
    ) -> GroupedData:
        bucketed = df.withColumn(
            block_col, hash_bucket(F.struct("id", "vector"), n_blocks)
        )
        replicated = bucketed.withColumn(
            other_col, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)))
        )
        return replicated.groupBy("query_block", "candidate_block")

    def search_tile(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        return search_block(query_rows, candidate_rows, k, exclude_self)[0]

    local_top_k = (
        group_by_tile(
            query_df, "query_block", query_blocks, "candidate_block", candidate_blocks
        )
        .cogroup(
            group_by_tile(
                candidate_df,
                "candidate_block",
                candidate_blocks,
                "query_block",
                query_blocks,
            )
        )
        .applyInArrow(search_tile, f"query_id long, vec_id long, score {kind}")
    )
    ranked = top_k_per_group(local_top_k, ["query_id"], "score", "vec_id", k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(rows: DataFrame, kind: str) -> DataFrame:
    typed = rows.selectExpr(
        "bigint(vec_id) AS id", f"CAST(embedding AS array<{kind}>) AS vector"
    )
    return typed.filter(F.col("id").isNotNull() & is_finite(F.col("vector")))


def _limit_duplicates(rows: DataFrame, k: int) -> DataFrame:
    """Keep at most ``k`` copies of a row: duplicates hash to one block, and only ``k`` can rank."""
    copies = F.explode(F.sequence(F.lit(1), F.least("count", F.lit(k))))
    return (
        rows.groupBy("id", "vector")
        .count()
        .withColumn("copy", copies)
        .select("id", "vector")
    )


def is_finite(vector: Column) -> Column:
    """Return true only if the vector is non-null and all its components are non-null and finite."""
    return F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)


@dataclass(frozen=True)
class _VectorBlock:
    ids: np.ndarray
    vectors: np.ndarray
    levels: list[np.ndarray]

    @classmethod
    def of(cls, rows: pa.Table, width: int) -> _VectorBlock:
        """Build a block sorted by ascending id, with segment statistics from coarse to fine."""
        rows = rows.sort_by("id")
        lists = rows["vector"].combine_chunks()
        values = lists.flatten().to_numpy()
        row_indices = lists.value_parent_indices().to_numpy()
        segment_sizes = [2]
        while 8 * segment_sizes[0] <= width:
            segment_sizes.insert(0, 4 * segment_sizes[0])
        padded_width = math.ceil(width / segment_sizes[0]) * segment_sizes[0]
        vectors = np.zeros((len(rows), padded_width), values.dtype)
        vectors[row_indices, positions_in_runs(row_indices)] = values
        levels = [segment_statistics(vectors, size) for size in segment_sizes]
        return cls(rows["id"].to_numpy(), vectors, levels)


def segment_statistics(vectors: np.ndarray, segment_size: int) -> np.ndarray:
    """Return segment means and standard deviations, scaled to preserve each vector's norm.

    The distance between two output rows is a lower bound on the distance between their vectors,
    and their inner product is an upper bound on the score.
    """
    segments = vectors.reshape(
        len(vectors), vectors.shape[1] // segment_size, segment_size
    )
    return math.sqrt(segment_size) * np.hstack(
        [segments.mean(axis=2), segments.std(axis=2)]
    )


def search_block(
    query_rows: pa.Table, candidate_rows: pa.Table, k: int, exclude_self: bool
) -> tuple[pa.Table, int]:
    """Return each query's top ``k`` candidates in a block, and the number of pairs scored.

    Candidates are processed in growing chunks, so the pruning thresholds (the k-th best scores)
    are already high before most candidates are examined.
    """
    tables = (query_rows, candidate_rows)
    width = max(
        pc.max(pc.list_value_length(table["vector"])).as_py() or 1 for table in tables
    )
    queries, candidates = (_VectorBlock.of(table, width) for table in tables)
    norms = [np.linalg.norm(block.levels[0], axis=1) for block in (queries, candidates)]
    tolerance = _BOUND_TOLERANCE * norms[0] * norms[1].max(initial=0)

    top_k = [np.zeros(0, int), np.zeros(0, int), np.zeros(0, queries.vectors.dtype)]
    thresholds = np.full(len(queries.ids), -np.inf)
    start = 0
    n_scored = 0
    while len(queries.ids) and start < len(candidates.ids):
        chunk = slice(
            start, start + min(start + 2 * k, 1 + _PAIRS_PER_BATCH // len(queries.ids))
        )
        mask = (queries.ids[:, None] != candidates.ids[chunk]) | (not exclude_self)
        for query_stats, candidate_stats in zip(queries.levels, candidates.levels):
            mask &= (
                _upper_bounds(query_stats, candidate_stats[chunk], mask)
                >= (thresholds - tolerance)[:, None]
            )
        rows, columns = np.nonzero(mask)
        scores = _pair_inner_products(
            queries.vectors, candidates.vectors[chunk], rows, columns
        )
        qualifies = scores >= thresholds[rows]
        new_hits = (rows[qualifies], columns[qualifies] + start, scores[qualifies])
        n_scored = n_scored + len(scores)
        start = chunk.stop

        rows, columns, scores = map(np.concatenate, zip(top_k, new_hits))
        order = np.lexsort((columns, -scores, rows))
        ranks = positions_in_runs(rows[order])
        top_k = [values[order[ranks < k]] for values in (rows, columns, scores)]
        kth = order[ranks == k - 1]
        thresholds[rows[kth]] = scores[kth]
    rows, columns, scores = top_k
    hits = {
        "query_id": queries.ids[rows],
        "vec_id": candidates.ids[columns],
        "score": scores,
    }
    return pa.table(hits), n_scored


def _upper_bounds(
    query_stats: np.ndarray, candidate_stats: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Compute score upper bounds from segment statistics, at least for the pairs in ``mask``."""
    if np.count_nonzero(mask) > _SPARSE_THRESHOLD * mask.size:
        return query_stats @ candidate_stats.T
    bounds = np.zeros(mask.shape)
    bounds[mask] = _pair_inner_products(query_stats, candidate_stats, *np.nonzero(mask))
    return bounds


def _pair_inner_products(
    left: np.ndarray, right: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    n_chunks = 1 + len(rows) * left.shape[1] // _PAIRS_PER_BATCH
    chunks = zip(np.array_split(rows, n_chunks), np.array_split(columns, n_chunks))
    return np.concatenate([_row_inner_products(left[i], right[j]) for i, j in chunks])


def _row_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    products = np.einsum("ij,ij->i", left, right)
    if products.dtype == np.int64:
        # Saturate on int64 overflow: a sum that wrapped around is off by a multiple of 2**64.
        error = np.einsum("ij,ij->i", left, right, dtype=float) - products
        products[error > 2.0**63], products[error < -(2.0**63)] = 2**63 - 1, 1 - 2**63
    return products
