"""Topic clustering of posts using spherical k-means (Dhillon and Modha, 2001)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.functions import vectors
from postlake.functions.matrices import nearest_rows, to_lists, to_matrix, unit_rows
from postlake.scaling import checkpoint
from postlake.sources.tables import create_empty_table

CENTROIDS_SCHEMA = "cluster_id int, centre array<double>, cluster_size bigint"
SEED_CANDIDATES_PER_CLUSTER = 128

_SEED_REFINEMENTS = 25
_SAME_DIRECTION_THRESHOLD = 1 - 1e-9


@dataclass(frozen=True)
class ClusteringResult:
    """Cluster assignments (``members``, one per post) and centroids (``centres``)."""

    members: DataFrame
    centres: DataFrame


def cluster_posts(
    posts: DataFrame,
    n_clusters: int = 16,
    tolerance: float = 0.01,
    max_iterations: int = 200,
) -> ClusteringResult:
    """Group ``(post_id, embedding)`` rows into non-empty clusters. Expects unit-length embeddings.

    Each iteration assigns posts to their nearest centroid and collects one aggregate row per
    cluster. It converges once the fraction of posts that change cluster is below ``tolerance``.
    """
    spark = posts.sparkSession
    posts = checkpoint(posts.select("post_id", "embedding"))
    distinct = posts.select("embedding").distinct().orderBy(F.xxhash64("embedding"))
    candidates = distinct.limit(SEED_CANDIDATES_PER_CLUSTER * n_clusters).toArrow()[
        "embedding"
    ]
    if not len(candidates):
        return _build_clustering_result(
            posts.withColumn("cluster_id", F.lit(0)),
            create_empty_table(spark, CENTROIDS_SCHEMA),
        )

    candidates = to_matrix(candidates)
    centroids = _init_centroids(candidates, n_clusters)
    means, sizes, _ = _run_kmeans_iteration(posts, centroids, centroids)
    for _ in range(max_iterations):
        next_centroids = _reseed_empty_clusters(means, sizes, candidates)
        next_means, next_sizes, n_reassigned = _run_kmeans_iteration(
            posts, next_centroids, centroids
        )
        if sizes.all() and n_reassigned < tolerance * sizes.sum():
            table = pa.table(
                [np.arange(len(sizes)), to_lists(means), sizes],
                ["cluster_id", "centre", "cluster_size"],
            )
            assignments = posts.withColumn(
                "cluster_id", nearest_rows("embedding", centroids)[0]
            )
            return _build_clustering_result(
                assignments, spark.createDataFrame(table, CENTROIDS_SCHEMA)
            )
        centroids = next_centroids
        means = next_means
        sizes = next_sizes
    raise RuntimeError(f"the clusters did not settle in {max_iterations} passes")


def _run_kmeans_iteration(
    posts: DataFrame, centroids: np.ndarray, previous_centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Assign posts to ``centroids`` and return the new centroids, sizes and reassignment count."""
    cluster_stats = (
        posts.select(
            "embedding",
            nearest_rows("embedding", centroids)[0].alias("cluster_id"),
            nearest_rows("embedding", previous_centroids)[0].alias("before"),
        )
        .groupBy("cluster_id")
        .agg(
            vectors.sum_vectors("embedding", centroids.shape[1]).alias("total"),
            F.count("*").alias("size"),
            F.expr("count_if(cluster_id != before) AS moved"),
        )
        .collect()
    )
    sums = np.zeros_like(centroids)
    sizes = np.zeros(len(centroids), np.int64)
    for cluster in cluster_stats:
        sums[cluster.cluster_id], sizes[cluster.cluster_id] = (
            cluster.total,
            cluster.size,
        )
    return unit_rows(sums), sizes, sum(cluster.moved for cluster in cluster_stats)


def _init_centroids(candidates: np.ndarray, n_clusters: int) -> np.ndarray:
    """Initialise centroids with k-means++ on a fixed-size sample to reduce full-data iterations."""
    rng = np.random.default_rng(0)
    centroids = candidates[:1]
    while len(centroids) < n_clusters:
        distance = np.maximum(
            _SAME_DIRECTION_THRESHOLD - (candidates @ centroids.T).max(axis=1), 0
        )
        if not distance.any():
            break
        centroids = np.vstack(
            [centroids, rng.choice(candidates, p=distance / distance.sum())]
        )
    for _ in range(_SEED_REFINEMENTS):
        membership = np.eye(len(centroids))[(candidates @ centroids.T).argmax(axis=1)]
        centroids = _reseed_empty_clusters(
            unit_rows(membership.T @ candidates), membership.sum(axis=0), candidates
        )
    return centroids


def _reseed_empty_clusters(
    centroids: np.ndarray, sizes: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Reseed each empty cluster with the candidate farthest from its nearest centroid."""
    centroids = centroids.copy()
    for cluster_id in np.flatnonzero(sizes == 0):
        centroids[cluster_id] = candidates[
            (candidates @ centroids.T).max(axis=1).argmin()
        ]
    return centroids


def _build_clustering_result(
    assignments: DataFrame, centroids: DataFrame
) -> ClusteringResult:
    similarity = vectors.dot("embedding", "centre").alias("similarity")
    members = assignments.join(F.broadcast(centroids), "cluster_id")
    return ClusteringResult(
        members.select("post_id", "cluster_id", similarity, "cluster_size"), centroids
    )
