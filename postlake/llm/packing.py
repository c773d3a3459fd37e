"""Length-bucketed training batches that minimise padding."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlake.llm.arrays import sizes_to_offsets
from postlake.llm.bpe import Tokenizer
from postlake.llm.documents import document_key
from postlake.llm.workspace import persist_result

MAX_CONTEXT = 1 << 20
MAX_BUCKETS = 128

# Shards per bucket for row numbering, so that no single task has to sort a whole bucket.
_NUM_SHARDS = 2048


def find_optimal_buckets(histogram: Mapping[int, int], n_buckets: int) -> list[int]:
    """Return the bucket lengths that minimise padding for ``{length: number of sequences}``.

    Uses dynamic programming: the optimal bucketing of the ``j`` shortest lengths extends that of a
    shorter prefix with one bucket fewer. The optimal split point is non-decreasing in ``j``, so
    each layer is computed by divide and conquer in ``O(n log n)``.
    """
    lengths = sorted(histogram)
    if len(lengths) <= n_buckets:
        return lengths
    cum_counts = sizes_to_offsets([histogram[length] for length in lengths])
    cost = cum_counts * np.array([0, *lengths])
    splits_by_layer = []
    for _ in range(n_buckets - 1):
        prev_cost, cost, splits = cost, np.zeros_like(cost), np.zeros_like(cost)
        stack = [(1, len(lengths), 0, len(lengths) - 1)]
        while stack:
            low, high, min_split, max_split = stack.pop()
            if low <= high:
                end = (low + high) // 2
                idx = slice(min_split, min(max_split + 1, end))
                totals = (
                    prev_cost[idx]
                    + (cum_counts[end] - cum_counts[idx]) * lengths[end - 1]
                )
                best = min_split + int(totals.argmin())
                cost[end], splits[end] = totals.min(), best
                stack += [
                    (low, end - 1, min_split, best),
                    (end + 1, high, best, max_split),
                ]
        splits_by_layer.append(splits)
    ends = [len(lengths)]
    for splits in reversed(splits_by_layer):
        ends.append(int(splits[ends[-1]]))
    return sorted({lengths[end - 1] for end in ends if end})


def plan_batches(
    docs: DataFrame,
    tokenizer: Tokenizer,
    context: int = 4096,
    n_buckets: int = 16,
    batch_tokens: int = 65_536,
) -> DataFrame:
    """Split documents into sequences and assign each sequence to a batch slot.

    A document longer than ``context`` is split into several sequences, so no token is dropped. Each
    sequence is padded to its bucket length, and a batch holds as many sequences of one bucket as
    fit into ``batch_tokens``; only a bucket's last batch can hold fewer. The order within a bucket
    is pseudo-random, deterministic and independent of the input partitioning.

    Returns one row per sequence: the key ``doc``, ``doc_id``, ``first_token``, ``n_tokens``,
    ``bucket_length``, ``padding``, ``batch_id`` and ``slot`` (both 0-based and contiguous). A null
    or empty text produces one row with no tokens, a bucket length of 0 and no batch. Rows with null
    ids and duplicate rows are packed normally, and other columns are ignored.
    """
    counts = docs.select(
        document_key().alias("doc"), "doc_id", tokenizer.count("text").alias("n")
    )
    return _split_and_assign_sequences(counts, context, n_buckets, batch_tokens)


def pack_sequences(
    docs: DataFrame,
    tokenizer: Tokenizer,
    context: int = 4096,
    n_buckets: int = 16,
    batch_tokens: int = 65_536,
) -> DataFrame:
    """Return the rows of ``plan_batches`` with each sequence's unpadded ``token_ids``.

    The result can be used for training without the source documents. Each text is encoded once,
    and a null or empty text produces an empty array.
    """
    token_ids = tokenizer.encode("text").alias("token_ids")
    encoded = docs.select(document_key().alias("doc"), "doc_id", token_ids)
    with_counts = encoded.withColumn("n", F.size("token_ids").cast("long"))
    return _split_and_assign_sequences(with_counts, context, n_buckets, batch_tokens)


def _split_and_assign_sequences(
    token_counts: DataFrame, context: int, n_buckets: int, batch_tokens: int
) -> DataFrame:
    """Split documents of ``n`` tokens, and any ``token_ids``, into sequences and assign batches."""
    if not (
        0 < context <= min(batch_tokens, MAX_CONTEXT) and 0 < n_buckets <= MAX_BUCKETS
    ):
        raise ValueError(
            f"need 1 to {MAX_BUCKETS} buckets and a context up to {MAX_CONTEXT} that fits a batch"
        )
    sequences = (
        persist_result(token_counts, "packing")
        .selectExpr(
            "*", f"explode(sequence(0L, greatest(n - 1, 0), {context}L)) AS first_token"
        )
        .selectExpr("*", f"least(n - first_token, {context}) AS n_tokens")
        .drop("n")
    )
    if "token_ids" in sequences.columns:
        token_slice = F.expr("slice(token_ids, int(first_token) + 1, int(n_tokens))")
        sequences = sequences.withColumn("token_ids", token_slice)
    non_empty = sequences.filter("n_tokens > 0")
    # Safe to collect: the histogram has at most one row per length up to the context length.
    buckets = find_optimal_buckets(
        dict(non_empty.groupBy("n_tokens").count().collect()), n_buckets
    )
    eligible = F.filter(
        F.lit(buckets).cast("array<long>"), lambda size: size >= F.col("n_tokens")
    )
    batched = _assign_batches(
        non_empty.withColumn("bucket_length", F.array_min(eligible)), batch_tokens
    )
    empty = sequences.filter("n_tokens = 0").withColumn(
        "bucket_length", F.col("n_tokens")
    )
    batch_columns = (
        "bucket_length",
        "bucket_length - n_tokens AS padding",
        "batch_id",
        "slot",
    )
    combined = batched.unionByName(empty, allowMissingColumns=True)
    return combined.selectExpr(*sequences.columns, *batch_columns)


def _assign_batches(sequences: DataFrame, batch_tokens: int) -> DataFrame:
    """Number each bucket's sequences across shards, then derive ``batch_id`` and ``slot``."""
    batch_size = f"({batch_tokens} DIV bucket_length)"
    hashed = sequences.withColumn("draw", F.xxhash64("doc", "first_token"))
    sharded = hashed.withColumn("shard", F.pmod("draw", F.lit(_NUM_SHARDS)))
    # At most MAX_BUCKETS * _NUM_SHARDS rows, regardless of corpus size.
    shard_counts = sharded.groupBy("bucket_length", "shard").count()
    shard_offsets = shard_counts.selectExpr(
        "*",
        "sum(count) OVER (PARTITION BY bucket_length ORDER BY shard) - count AS start",
    )
    batch_offsets = (
        shard_counts.groupBy("bucket_length")
        .agg(F.expr(f"(sum(count) + {batch_size} - 1) DIV {batch_size} AS batches"))
        .selectExpr(
            "bucket_length",
            "sum(batches) OVER (ORDER BY bucket_length) - batches AS base",
        )
    )
    window = Window.partitionBy("bucket_length", "shard").orderBy(
        "draw", "doc", "first_token"
    )
    offsets = F.broadcast(shard_offsets.join(batch_offsets, "bucket_length"))
    return (
        sharded.join(offsets, ["bucket_length", "shard"])
        .withColumn("place", F.col("start") + F.row_number().over(window) - 1)
        .selectExpr(
            *sequences.columns,
            f"base + place DIV {batch_size} AS batch_id",
            f"int(place % {batch_size}) AS slot",
        )
    )


def fill_batches(
    plan: DataFrame, docs: DataFrame, tokenizer: Tokenizer, pad_id: int
) -> DataFrame:
    """Materialise a plan: one row per ``batch_id`` with ``input_ids``, a padded array per slot."""
    texts = docs.select(document_key().alias("doc"), "text").dropDuplicates(["doc"])
    encoded = texts.select("doc", tokenizer.encode("text").alias("ids"))
    padded = F.concat(
        F.expr("slice(ids, int(first_token) + 1, int(n_tokens))"),
        F.array_repeat(F.lit(pad_id), F.col("padding").cast("int")),
    )
    slots = F.sort_array(F.collect_list(F.struct("slot", padded.alias("ids"))))
    sequences = plan.filter("batch_id IS NOT NULL").join(encoded, "doc")
    return sequences.groupBy("batch_id").agg(slots["ids"].alias("input_ids"))
