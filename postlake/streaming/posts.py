"""Streaming jobs for uploaded files and scraped rows.

These jobs use no watermark: a post may first arrive months late, and a mistyped date may be
decades in the future, so rows must never be dropped based on event time.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postlake.functions.cells import utc_timestamp_literal
from postlake.operators import bronze
from postlake.operators.encoders import Encoder
from postlake.plans.merge import merge_serving, merge_silver
from postlake.plans.warehouse import Warehouse
from postlake.scaling import STREAM_SALTS
from postlake.sources.sheets import decode_sheets
from postlake.sources.store import Transaction
from postlake.sources.uploads import WatchedFolder
from postlake.streaming.runner import start_file_stream, start_stream

LATE_AFTER_DAYS = 7


def ingest_files(
    warehouse: Warehouse,
    files: DataFrame | WatchedFolder,
    trigger_interval: str | None = None,
    aliases: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Append valid files to bronze with their arrival timestamps, and record rejected files."""

    def append_batch(txn: Transaction, batch_df: DataFrame) -> None:
        validated_sheets = bronze.validate_post_sheets(decode_sheets(batch_df), aliases)
        txn.append(
            "posts",
            bronze.extract_posts_from_sheets(validated_sheets, F.col("received_at")),
        )
        txn.append("refused_files", bronze.get_rejected_post_files(validated_sheets))

    return start_file_stream(files, warehouse.bronze, append_batch, trigger_interval)


def upsert_silver(
    warehouse: Warehouse,
    raw_df: DataFrame,
    now: datetime | None = None,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert posts into silver. The result matches a full rebuild from all rows received."""
    parsed_df = bronze.parse_raw_posts(raw_df, utc_timestamp_literal(now))
    return start_stream(
        parsed_df, warehouse.silver, "posts", merge_silver, trigger_interval
    )


def maintain_serving(
    warehouse: Warehouse,
    raw_df: DataFrame,
    encoder: Encoder,
    now: datetime | None = None,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Update the serving posts, index and vectors in one atomic commit per micro-batch."""

    def merge_batch(txn: Transaction, batch_df: DataFrame) -> None:
        merge_serving(txn, batch_df, encoder, now)

    parsed_df = bronze.parse_raw_posts(raw_df, utc_timestamp_literal(now))
    return start_stream(
        parsed_df, warehouse.serving, "posts", merge_batch, trigger_interval
    )


def maintain_activity_counts(
    warehouse: Warehouse, raw_df: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Incrementally update ``daily_counts`` in the ``activity`` store.

    Counts rows, distinct posts and late-arriving rows per subreddit and day.
    """
    group_keys = ["subreddit", "created_day"]
    events_df = (
        bronze.parse_raw_posts(raw_df, utc_timestamp_literal())
        .filter("post_id IS NOT NULL AND created_utc IS NOT NULL")
        .selectExpr(
            "subreddit",
            "date(created_utc) AS created_day",
            "post_id",
            f"ingested_at > created_utc + INTERVAL {LATE_AFTER_DAYS} DAYS AS late",
        )
    )
    # Streaming does not support distinct aggregations, so deduplicate and then count. Deduplicating
    # on a salted key first avoids skew from a heavily scraped post's duplicates all going to one task.
    deduplicated_df = (
        events_df.withColumn("salt", F.spark_partition_id() % STREAM_SALTS)
        .dropDuplicates([*group_keys, "post_id", "salt"])
        .dropDuplicates([*group_keys, "post_id"])
    )
    counts_df = (
        events_df.selectExpr(*group_keys, "false AS new_post", "late")
        .unionByName(
            deduplicated_df.selectExpr(*group_keys, "true AS new_post", "false AS late")
        )
        .groupBy(*group_keys)
        .agg(
            F.expr("count_if(NOT new_post) AS n_rows"),
            F.count_if("new_post").alias("n_posts"),
            F.count_if("late").alias("n_late"),
        )
    )

    def upsert_batch(txn: Transaction, batch_df: DataFrame) -> None:
        txn.upsert("daily_counts", batch_df, group_keys)

    return start_stream(
        counts_df, warehouse.store("activity"), "posts", upsert_batch, trigger_interval
    )
