"""Half-open, 0-based spans ``[start, stop)`` over a document's bytes or lines."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``(doc, start, stop)`` rows into sorted ``spans`` per doc."""
    window = Window.partitionBy("doc").orderBy("start")
    prev_max_stop = F.max("stop").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.groupBy("doc", "start")
        .agg(F.max("stop").alias("stop"))
        .withColumn("after_gap", F.col("start") > prev_max_stop)
        .withColumn("span", F.count_if("after_gap").over(window))
        .groupBy("doc", "span")
        .agg(
            F.min("start").cast("int").alias("start"),
            F.max("stop").cast("int").alias("stop"),
        )
        .groupBy("doc")
        .agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans"))
    )


def spans_or_empty(spans: Column) -> Column:
    return F.coalesce(spans, F.array().cast("array<struct<start: int, stop: int>>"))


def total_length(spans: Column) -> Column:
    zero = F.lit(0).cast("long")
    return F.aggregate(
        spans, zero, lambda total, span: total + span["stop"] - span["start"]
    )


def between(
    spans: Column, size: Column, slice_fn: Callable[[Column, Column], Column]
) -> Column:
    """Extract the segments outside the spans using ``slice_fn(1-based position, length)``."""
    starts = F.concat(F.array(F.lit(0)), spans["stop"])
    stops = F.concat(spans["start"], F.array(size))
    return F.zip_with(
        starts, stops, lambda start, stop: slice_fn(start + 1, stop - start)
    )
