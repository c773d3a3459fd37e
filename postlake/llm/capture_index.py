"""A globally sorted capture index, built with an external merge sort.

Each task sorts the captures it reads, and each archive is stored as one sorted run. The key space
is then range-partitioned into bounded partitions, and each partition merges its slices of the runs
with a loser tree (Knuth, volume 3, 5.4.1). Partitioning uses the full sort key, so even a single
URL's history can be spread across tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postlake.llm.arrays import run_start_mask
from postlake.llm.warc import CAPTURES_SCHEMA
from postlake.llm.workspace import Workspace, persist_result
from postlake.scaling import salted_join

# Capture groups: host (without user info or "www."), port (other than 80 or 443), path and query.
_URL_PARTS = (
    r"^[a-z][a-z0-9+.-]*://(?:[^/?#]*@)?(?:www\d*\.)?([^/?#]*?)\.?"
    r"(?::80|:443|(:\d+))?(?![^/?#])/?([^?#]*)\??([^#]*)"
)


def url_key(url: Column) -> Column:
    """A URL in sort-friendly form, as in ``org,example)/page?a=1&b=2``.

    Case, scheme, user, ``www``, usual ports, the order of parameters and the fragment are ignored.
    Text that is no URL is its own key, in lower case, and null gives the empty key.
    """
    lower_url = F.lower(F.coalesce(url, F.lit("")))
    host, port, path, query = (
        F.regexp_extract(lower_url, _URL_PARTS, n) for n in range(1, 5)
    )
    sorted_query = F.concat(
        F.lit("?"), F.array_join(F.sort_array(F.split(query, "&")), "&")
    )
    reversed_host = F.array_join(F.reverse(F.split(host, r"\.")), ",")
    key = F.concat_ws(
        "", reversed_host, port, F.lit(")/"), path, F.when(query != "", sorted_query)
    )
    return F.when(host != "", key).otherwise(lower_url)


def build_index(captures: DataFrame, range_rows: int = 200_000) -> DataFrame:
    """Sort the captures from ``read_archives`` by URL key and capture time across all archives.

    Adds ``url_key``, the zero-based global ``position``, the one-based ``capture_no`` within the
    URL key, and the key's total ``n_captures``. Ties are broken by record id, archive and offset,
    with nulls first. Payloads and extra columns are dropped. Each task merges about ``range_rows``
    captures.
    """
    spark = captures.sparkSession
    metadata = captures.select(*StructType.fromDDL(CAPTURES_SCHEMA).names)
    keyed = metadata.withColumn("url_key", url_key(F.col("url")))
    with Workspace(spark, "capture-index") as workspace:
        runs, n_rows = workspace.save_observing(
            keyed.withColumn("sort_key", _sort_key())
            .sortWithinPartitions("archive", "sort_key")
            .withColumn("run", F.xxhash64(F.spark_partition_id(), "archive"))
            .withColumn("place", F.monotonically_increasing_id()),
            "count(*)",
        )
        n_partitions = max(
            -(-n_rows // range_rows), spark.sparkContext.defaultParallelism
        )
        run_slices = runs.repartitionByRange(
            n_partitions, "sort_key"
        ).sortWithinPartitions("place")
        merged = run_slices.mapInArrow(_merge_range, runs.schema).select(*keyed.columns)
        index, _ = workspace.save_numbered(merged, "position")

        url_stats = index.groupBy("url_key").agg(
            F.min("position").alias("start"), F.count("*").alias("n_captures")
        )
        joined = salted_join(index, url_stats, ["url_key"], "inner", salt_by="position")
        history_exprs = ("position - start + 1 AS capture_no", "n_captures")
        return persist_result(
            joined.selectExpr(*index.columns, *history_exprs), "capture-index"
        )


def _sort_key() -> Column:
    """Build the index sort key as a null-free struct that sorts the same in Spark and Python."""
    min_string, min_long = F.lit(""), F.lit(-(2**63))
    return F.struct(
        "url_key",
        F.coalesce(F.unix_micros("captured_at"), min_long).alias("captured_at"),
        F.coalesce("record_id", min_string).alias("record_id"),
        F.coalesce("archive", min_string).alias("archive"),
        F.coalesce("offset", min_long).alias("offset"),
    )


def _merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the sorted run slices stored consecutively in a partition."""
    if buffered := list(batches):
        table = pa.Table.from_batches(buffered)
        key_fields = (field.to_pylist() for field in table["sort_key"].flatten())
        keys = list(zip(*key_fields, range(len(table))))
        bounds = [*np.flatnonzero(run_start_mask(table["run"].to_numpy())), len(table)]
        merged = loser_tree_merge(
            [keys[start:stop] for start, stop in pairwise(bounds)]
        )
        yield from table.take([key[-1] for key in merged]).to_batches(
            max_chunksize=10_000
        )


def loser_tree_merge[Key](runs: Sequence[Iterable[Key]]) -> Iterator[Key]:
    """Merge ``k`` sorted runs using a tournament tree, with one comparison per item per level.

    Each internal node stores the run that lost its comparison. After an item is emitted, only the
    winning run's path to the root is recomputed. An exhausted run loses every comparison.
    """
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, None) for iterator in iterators]
    k = len(iterators)

    def precedes(run: int, other: int) -> bool:
        return heads[run] is not None and (
            heads[other] is None or heads[run] < heads[other]
        )

    losers = [0] * k
    winners = [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (right, left) if precedes(right, left) else (left, right)
        )
    winner = winners[1] if k else None
    while k and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        node = (winner + k) // 2
        while node:
            if precedes(losers[node], winner):
                winner, losers[node] = losers[node], winner
            node //= 2
