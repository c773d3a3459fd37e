"""Exact document length statistics, all derived from a single histogram.

A corpus of ``T`` tokens has at most ``sqrt(2 * T) + 1`` distinct lengths, so the texts are encoded
once and subsequent queries against the histogram are cheap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlake.llm.bpe import Tokenizer
from postlake.llm.workspace import persist_result

_LENGTHS_PER_BLOCK = 4096


def length_histogram(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return one row per encoded length ``n_tokens``, with its ``n_docs`` and the suffix sums.

    ``docs_from`` and ``tokens_from`` cover the documents at least that long; ``total_docs`` and
    ``total_tokens`` cover all documents. ``shorter`` is the next smaller length, or -1.
    ``share_up_to`` is the fraction of documents at most that long, and ``truncated_tokens`` is the
    total token count if every document is truncated to that length.

    Only ``text`` is read. Null and empty texts have length 0, duplicate rows each count, and an
    empty input returns no rows.
    """
    lengths = docs.select(tokenizer.count("text").alias("n_tokens"))
    counts = persist_result(
        lengths.groupBy("n_tokens").agg(F.count("*").alias("n_docs")), "lengths"
    )
    shorter_docs = F.col("total_docs") - F.col("docs_from")
    return _with_suffix_sums(counts).withColumns(
        {
            "share_up_to": (shorter_docs + F.col("n_docs")) / F.col("total_docs"),
            "truncated_tokens": _truncated_token_total(F.col("n_tokens")),
        }
    )


def _with_suffix_sums(counts: DataFrame) -> DataFrame:
    """Compute suffix sums within each block of lengths, then add the totals of later blocks."""
    rows = counts.selectExpr(
        "*",
        "n_tokens * n_docs AS tokens",
        f"n_tokens DIV {_LENGTHS_PER_BLOCK} AS block",
    )
    block_totals = rows.groupBy("block").agg(
        F.sum("n_docs").alias("docs"),
        F.sum("tokens").alias("tokens"),
        F.max("n_tokens").alias("top"),
    )
    block_window = Window.orderBy("block")
    later_blocks_window = Window.orderBy(F.desc("block")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    full_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_offsets = block_totals.select(
        "block",
        F.zeroifnull(F.sum("docs").over(later_blocks_window)).alias("later_docs"),
        F.zeroifnull(F.sum("tokens").over(later_blocks_window)).alias("later_tokens"),
        F.lag("top", 1, -1).over(block_window).alias("earlier_top"),
        F.sum("docs").over(full_window).alias("total_docs"),
        F.sum("tokens").over(full_window).alias("total_tokens"),
    )
    length_desc_window = Window.partitionBy("block").orderBy(F.desc("n_tokens"))
    return rows.join(block_offsets, "block").select(
        "n_tokens",
        "n_docs",
        F.coalesce(F.lead("n_tokens").over(length_desc_window), "earlier_top").alias(
            "shorter"
        ),
        (F.sum("n_docs").over(length_desc_window) + F.col("later_docs")).alias(
            "docs_from"
        ),
        (F.sum("tokens").over(length_desc_window) + F.col("later_tokens")).alias(
            "tokens_from"
        ),
        "total_docs",
        "total_tokens",
    )


def _truncated_token_total(limit: Column) -> Column:
    """Return the total tokens after truncation; valid where ``shorter < limit <= n_tokens``."""
    return F.col("total_tokens") - F.col("tokens_from") + limit * F.col("docs_from")


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``kept_tokens``, ``lost_tokens`` and ``docs_cut`` for each ``context_limit``."""
    if min(limits, default=0) < 0:
        raise ValueError("a context limit cannot be negative")
    length = F.col("n_tokens")
    is_longest = F.expr("docs_from = n_docs")
    matching_limits = F.filter(
        F.lit(sorted(set(limits))).cast("array<long>"),
        lambda limit: (limit > F.col("shorter")) & ((limit <= length) | is_longest),
    )
    kept_tokens = _truncated_token_total(F.least("context_limit", length))
    return histogram.withColumn("context_limit", F.explode(matching_limits)).select(
        "context_limit",
        kept_tokens.alias("kept_tokens"),
        (F.col("total_tokens") - kept_tokens).alias("lost_tokens"),
        F.expr("docs_from - if(context_limit < n_tokens, 0, n_docs) AS docs_cut"),
    )


def length_quantiles(histogram: DataFrame, quantiles: Sequence[float]) -> DataFrame:
    """Return the smallest ``n_tokens`` covering each requested fraction (``share``) of docs."""
    if not all(0 <= quantile <= 1 for quantile in quantiles):
        raise ValueError("a share must lie between 0 and 1")
    shorter_docs = F.col("total_docs") - F.col("docs_from")

    def is_in_bin(quantile: Column) -> Column:
        # Use decimal arithmetic, because 0.07 * 100 exceeds 7 in binary floating point.
        rank = F.greatest(
            F.ceil(quantile.cast("decimal(13, 12)") * F.col("total_docs")), F.lit(1)
        )
        return (rank - shorter_docs).between(1, F.col("n_docs"))

    matching = F.filter(
        F.lit(sorted(set(map(float, quantiles)))).cast("array<double>"), is_in_bin
    )
    return histogram.select(F.explode(matching).alias("share"), "n_tokens")
