"""Near-duplicate document clustering by weighted Jaccard similarity of word shingles.

Exact duplicates are first collapsed into one node. BagMinHash signatures are split into LSH bands,
and nodes that collide in a band are verified against their full shingle multisets (bags). The
connected components of the verified edges form the clusters.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.llm.arrays import (
    sizes_to_offsets,
    positions_in_runs,
    iter_chunk_ranges,
    run_start_mask,
    splitmix64_finalize,
)
from postlake.llm.bag_minhash import compute_signatures
from postlake.llm.documents import (
    hint_shuffle_hash,
    digest,
    document_key,
    extract_doc_id,
    temp_column_name,
    evaluate_once,
    text_or_empty,
    join_document_results,
    words,
)
from postlake.llm.overlap import find_similar_components
from postlake.llm.workspace import Workspace, persist_result
from postlake.scaling import salted_join

_POINTS_PER_BATCH = 32_768


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity and LSH settings for near-duplicate detection.

    A pair with similarity ``s`` shares no band with probability ``(1 - s ** band_rows) ** bands``;
    by default three in a million at the threshold. ``tile_items`` limits the shingles that a task
    compares at once and does not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 5
    tile_items: int = 500_000

    def __post_init__(self) -> None:
        counts = (self.shingle_words, self.bands, self.band_rows, self.tile_items)
        if not 0 < self.threshold <= 1 or min(counts) < 1:
            raise ValueError(
                "the threshold must lie in (0, 1] and all counts must be positive"
            )


def near_duplicate_classes(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``class_id`` (the smallest id in a document's cluster), ``class_size`` and ``is_first``.

    Text is lower-cased and split on whitespace. A text shorter than the shingle size is a single
    shingle, so null, empty and blank texts form one cluster. Null ids sort last, and a cluster with
    only null ids has a null ``class_id``. Duplicate rows each count towards the size and get the
    same result. Empty input returns an empty DataFrame.
    """

    def build_cluster_columns(row: Column) -> dict[str, Column]:
        return {
            "class_id": F.coalesce(extract_doc_id(row["first"]), "doc_id"),
            "class_size": F.coalesce(row["size"], F.lit(1)),
            "is_first": row["first"].eqNullSafe(row["doc"]),
        }

    return join_document_results(
        docs, _find_duplicates(docs, config), build_cluster_columns
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each ``near_duplicate_classes`` cluster, unchanged.

    Ties between rows with the same id and text are broken arbitrarily.
    """
    join_key = temp_column_name()
    duplicates = (
        _find_duplicates(docs, config)
        .filter("doc <> first")
        .select(F.col("doc").alias(join_key))
    )
    distinct_docs = docs.withColumn(join_key, document_key()).dropDuplicates([join_key])
    return distinct_docs.join(hint_shuffle_hash(duplicates), join_key, "anti").drop(
        join_key
    )


def _find_duplicates(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return ``(doc, first, size)`` for documents in clusters of at least two rows."""
    texts = docs.select(document_key().alias("doc"), text_or_empty().alias("text"))
    shingles = _hash_shingles(F.col("text"), config.shingle_words)
    with Workspace(docs.sparkSession, "near-duplicates") as workspace:
        shingled = texts.select(
            "doc", digest("text").alias("digest"), shingles.alias("buckets")
        )
        bucketed = workspace.save(
            _transform_column(shingled, "buckets", lambda s: _band_buckets(s, config))
        )
        deduplicated = bucketed.groupBy("digest").agg(
            F.min("doc").alias("doc"),
            F.count("*").alias("copies"),
            F.first("buckets").alias("buckets"),
        )
        nodes = workspace.save(
            deduplicated.withColumn("node", F.monotonically_increasing_id())
        )

        entries = nodes.select("node", F.explode("buckets").alias("bucket"))
        shared_buckets = entries.groupBy("bucket").count().filter("count > 1")
        members = workspace.save(
            salted_join(entries, shared_buckets, ["bucket"], "semi", salt_by="node")
        )
        candidates = workspace.save(
            nodes.join(members.select("node").distinct(), "node")["doc", "node"]
        )
        candidate_texts = texts.join(
            hint_shuffle_hash(candidates), "doc"
        ).dropDuplicates(["doc"])
        bags = _transform_column(
            candidate_texts.select("node", shingles.alias("items")),
            "items",
            _bags_to_sets,
        )
        bags = workspace.save(bags.withColumn("size", F.size("items").cast("long")))

        roots = find_similar_components(
            workspace, members, bags, config.threshold, config.tile_items
        )
        clustered = nodes.join(roots, "node", "left")
        clustered = workspace.save(
            clustered.selectExpr("digest", "doc", "copies", "nvl(root, node) AS root")
        )
        return persist_result(
            _assign_class_members(bucketed.select("doc", "digest"), clustered),
            "near-duplicates",
        )


def _assign_class_members(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join each component's first document and size to its nodes, then to documents by digest."""
    clusters = nodes.groupBy("root").agg(
        F.min("doc").alias("first"), F.sum("copies").alias("size")
    )
    by_text = salted_join(
        nodes.drop("doc"), clusters.filter("size > 1"), ["root"], "inner", "digest"
    )
    by_doc = salted_join(docs, by_text, ["digest"], "inner", salt_by="doc")
    return by_doc.select("doc", "first", "size").distinct()


def _transform_column(
    df: DataFrame, column: str, func: Callable[[pa.Array], pa.Array]
) -> DataFrame:
    """Replace a column with the result of a type-preserving Arrow function."""
    column_index = df.columns.index(column)

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.set_column(column_index, column, func(batch[column]))

    return df.mapInArrow(transform_batches, df.schema.toNullable())


def _hash_shingles(text: Column, size: int) -> Column:
    """Return a 64-bit hash for every shingle of ``size`` words, including duplicates."""

    def hash_ngrams(word_hashes: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(word_hashes) - size + 1, F.lit(1))
        )
        return F.transform(
            starts, lambda start: F.xxhash64(F.slice(word_hashes, start, size))
        )

    return evaluate_once(
        F.transform(words(F.lower(text)), lambda word: F.xxhash64(word)), hash_ngrams
    )


def _sorted_bags(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort each list; return the flat shingles, offsets and a per-list first-occurrence mask."""
    shingles = lists.flatten().to_numpy().astype(np.uint64)
    offsets = sizes_to_offsets(lists.value_lengths().to_numpy())
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_run_start = run_start_mask(shingles)
    is_run_start[offsets[:-1]] = True
    return shingles, offsets, is_run_start


def _band_buckets(lists: pa.ListArray, config: SimilarityConfig) -> pa.ListArray:
    """Return one LSH bucket id per band of each bag's signature."""
    bands = config.bands
    signature_size = config.bands * config.band_rows
    buckets = np.zeros((len(lists), bands), np.uint64)
    point_offsets = sizes_to_offsets(lists.value_lengths().to_numpy() + signature_size)
    for start, stop in iter_chunk_ranges(point_offsets, _POINTS_PER_BATCH):
        shingles, offsets, is_run_start = _sorted_bags(lists[start:stop])
        bag_ids = np.repeat(np.arange(stop - start), np.diff(offsets))
        weights = np.diff(np.flatnonzero(is_run_start), append=len(shingles))
        signatures = compute_signatures(
            bag_ids[is_run_start],
            shingles[is_run_start],
            weights,
            stop - start,
            signature_size,
        )
        buckets[start:stop] = signatures.reshape(stop - start, bands, -1).sum(axis=2)
    offsets = np.arange(len(lists) + 1) * bands
    return pa.ListArray.from_arrays(offsets, buckets.ravel().view(np.int64))


def _bags_to_sets(lists: pa.ListArray) -> pa.ListArray:
    """Convert bags to sets by mapping each occurrence of a shingle to a distinct item."""
    shingles, offsets, is_run_start = _sorted_bags(lists)
    items = shingles + splitmix64_finalize(
        positions_in_runs(np.cumsum(is_run_start)).astype(np.uint64)
    )
    return pa.ListArray.from_arrays(offsets, items.view(np.int64))
