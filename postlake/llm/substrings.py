"""Exact substring deduplication with a partitioned suffix array (based on Lee et al., 2022).

A suffix array of the whole corpus would take many times its size. However, two suffixes need to be
compared only if their first ``min_bytes`` match, in which case they share an anchor q-gram. Spark
therefore buckets text segments by anchor, drops singleton buckets, and has each task suffix-sort
its buckets by bucket-pointer refinement. Identical segments are sorted once, and oversized buckets
are recursively re-bucketed by a longer q-gram.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.llm.anchors import MAX_WINDOW, split_into_anchored_segments
from postlake.llm.arrays import flatten_bytes, iter_chunk_ranges, run_start_mask
from postlake.llm.documents import (
    hint_shuffle_hash,
    digest,
    document_key,
    evaluate_once,
    text_or_empty,
    join_document_results,
)
from postlake.llm.spans import between, merge_spans, spans_or_empty
from postlake.llm.suffix_sort import find_repeat_starts
from postlake.llm.workspace import Workspace, persist_result
from postlake.scaling import salted_join

_SORTED_BYTES_PER_BATCH = 1 << 18
# Each re-bucketing pass divides the number of window bytes outside the anchor by this factor.
_ANCHOR_GROWTH = 8


def remove_repeated_strings(
    docs: DataFrame, min_bytes: int = 400, bucket_bytes: int = 1 << 21
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that occurs more than once.

    Texts are compared as UTF-8. Occurrences may be in the same document and may overlap, but never
    cross document boundaries. All occurrences are removed. ``bucket_bytes`` limits how much a task
    sorts at once and does not affect the result.

    Adds ``removed_spans``, the merged byte ranges removed, and ``kept_bytes``, the exact remaining
    bytes. ``text`` is replaced by the remaining text, excluding partially removed characters. A
    null text stays null and has no bytes. Every row is a document regardless of its id, so
    duplicate rows match each other. An empty input returns an empty DataFrame.
    """
    if not 0 < min_bytes <= MAX_WINDOW:
        raise ValueError(f"min_bytes must lie between 1 and {MAX_WINDOW}")
    texts = docs.select(
        document_key().alias("source"), text_or_empty().cast("binary").alias("data")
    )
    with Workspace(docs.sparkSession, "substrings") as workspace:
        spans = _find_repeated_spans(
            workspace, texts, min_bytes, max(min_bytes // 4, 1), bucket_bytes
        )
        merged = persist_result(
            merge_spans(spans.withColumnRenamed("source", "doc")), "repeated-strings"
        )
    return join_document_results(
        docs, merged, lambda row: _remove_spans(spans_or_empty(row["spans"]))
    )


def _find_repeated_spans(
    workspace: Workspace,
    texts: DataFrame,
    window_size: int,
    gram_size: int,
    bucket_bytes: int,
) -> DataFrame:
    """Return ``(source, start, stop)`` byte spans of repeated windows in ``(source, data)``."""
    segments = workspace.save(
        _segments_with_shared_anchors(workspace, texts, window_size, gram_size)
    )
    segment_counts = segments.groupBy("anchor", "data").agg(
        F.count("*").alias("copies")
    )
    distinct = workspace.save(segment_counts.withColumn("piece", digest("data")))
    # A bucket needs no sorting if every segment in it has an exact duplicate.
    bucket_stats = distinct.groupBy("anchor").agg(
        F.sum(F.length("data")).alias("load"), F.min("copies").alias("fewest")
    )
    buckets, max_size = workspace.save_observing(
        bucket_stats.filter("fewest = 1"), "coalesce(max(load), 0)"
    )

    spans = distinct.filter("copies > 1").selectExpr(
        "piece", "0 AS start", "length(data) AS stop"
    )
    if max_size > bucket_bytes and gram_size < window_size:
        oversized = distinct.join(
            buckets.filter(F.col("load") > bucket_bytes), "anchor", "semi"
        )
        to_rebucket = workspace.save(
            oversized.selectExpr("piece AS source", "data").repartition("source")
        )
        next_gram_size = window_size - (window_size - gram_size) // _ANCHOR_GROWTH
        spans = spans.union(
            _find_repeated_spans(
                workspace, to_rebucket, window_size, next_gram_size, bucket_bytes
            )
        )
        buckets = buckets.filter(F.col("load") <= bucket_bytes)
    spans = workspace.save(
        spans.union(
            _sort_buckets(distinct.join(buckets, "anchor", "semi"), window_size)
        )
    )

    occurrences = segments.selectExpr("piece", "source", "start AS origin")
    joined = salted_join(occurrences, spans, ["piece"], "inner", salt_by="source")
    return joined.selectExpr(
        "source", "origin + start AS start", "origin + stop AS stop"
    )


def _segments_with_shared_anchors(
    workspace: Workspace, texts: DataFrame, window_size: int, gram_size: int
) -> DataFrame:
    """Extract the segments whose anchor occurs more than once; only these can contain repeats."""
    segments = workspace.save(
        split_into_anchored_segments(texts, window_size, gram_size)
    )
    shared_anchors = (
        segments.groupBy("anchor").agg(F.sum("places").alias("n")).filter("n > 1")
    )
    candidates = workspace.save(
        salted_join(segments, shared_anchors, ["anchor"], "semi", salt_by="source")
        .groupBy("source")
        .agg(
            F.sort_array(F.collect_set(F.struct("start", "size", "anchor"))).alias(
                "wanted"
            )
        )
    )
    segment = (
        "struct(s.start, s.anchor, substring(data, int(s.start) + 1, int(s.size)))"
    )
    return (
        texts.join(hint_shuffle_hash(candidates), "source")
        .selectExpr(
            "source",
            f"inline(transform(wanted, s -> {segment})) AS (start, anchor, data)",
        )
        .withColumn("piece", digest("data"))
    )


def _sort_buckets(segments: DataFrame, window_size: int) -> DataFrame:
    """Suffix-sort batches of whole buckets and return the repeated spans of each segment."""

    def find_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_bucket(batches):
            data, offsets = flatten_bytes(batch["data"])
            starts = find_repeat_starts(data, offsets, window_size)
            row_indices = np.searchsorted(offsets, starts, "right") - 1
            run_starts = np.flatnonzero(
                run_start_mask(starts - np.arange(len(starts)))
                | run_start_mask(row_indices)
            )
            span_starts = starts[run_starts] - offsets[row_indices[run_starts]]
            span_stops = (
                span_starts + np.diff(run_starts, append=len(starts)) + window_size - 1
            )
            columns = [
                batch["piece"].take(row_indices[run_starts]),
                span_starts,
                span_stops,
            ]
            yield pa.record_batch(columns, ["piece", "start", "stop"])

    partitioned = segments.select("anchor", "piece", "data").repartition("anchor")
    schema = "piece binary, start long, stop long"
    return partitioned.sortWithinPartitions("anchor").mapInArrow(find_spans, schema)


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by anchor into small batches without splitting a bucket."""
    carryover = []
    for batch in batches:
        rows = pa.concat_batches([*carryover, batch])
        bounds = np.append(
            np.flatnonzero(run_start_mask(rows["anchor"].to_numpy())), len(rows)
        )
        ranges = iter_chunk_ranges(
            flatten_bytes(rows["data"])[1][bounds], _SORTED_BYTES_PER_BATCH
        )
        chunks = [rows[bounds[start] : bounds[stop]] for start, stop in ranges]
        yield from chunks[:-1]
        carryover = chunks[-1:]
    yield from carryover


def _remove_spans(spans: Column) -> dict[str, Column]:
    def extract_remaining(data: Column) -> Column:
        return between(
            spans,
            F.length(data),
            lambda pos, n: F.substring(data, pos, n).cast("string"),
        )

    def trim_partial_chars(part: Column) -> Column:
        trimmed = F.btrim(F.make_valid_utf8(part), F.lit("\N{REPLACEMENT CHARACTER}"))
        return F.when(F.is_valid_utf8(part), part).otherwise(trimmed)

    parts = evaluate_once(text_or_empty().cast("binary"), extract_remaining)
    text = F.array_join(F.transform(parts, trim_partial_chars), "")
    return {
        "text": F.when(F.size(spans) > 0, text).otherwise(F.col("text")),
        "removed_spans": spans,
        "kept_bytes": F.array_join(parts, "").cast("binary"),
    }
