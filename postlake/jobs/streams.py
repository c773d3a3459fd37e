"""Backfill jobs that replay a full input table through a streaming query into a new warehouse.

The input is replayed in several batches, and the query is stopped and restarted between them. Each
job returns the output table of its stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlake.functions.vectors import to_text
from postlake.jobs.corpus import indexed_posts
from postlake.jobs.hybrid import ensure_searchable_warehouse
from postlake.jobs.inputs import RUN_TIMESTAMP, Inputs
from postlake.jobs.labels import MIXED_FILES
from postlake.plans.gold import label_log
from postlake.plans.warehouse import Warehouse
from postlake.schemas import SILVER_COLUMNS
from postlake.sources.tables import read_table
from postlake.streaming import labels, posts, search
from postlake.streaming.runner import replay


def stream_bronze_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each incoming post file into bronze exactly once."""
    warehouse = Warehouse(spark)
    files = read_table(spark, data_dir, "post_files")
    replay(files, lambda stream: posts.ingest_files(warehouse, stream))
    return warehouse.bronze.table("posts")


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert scraped posts into silver, handling late and duplicate rows."""
    warehouse = Warehouse(spark)
    raw_df = read_table(spark, data_dir, "raw_posts")
    replay(raw_df, lambda stream: posts.upsert_silver(warehouse, stream, RUN_TIMESTAMP))
    return warehouse.silver.table("posts").select(*SILVER_COLUMNS, "ingested_at")


def stream_searchable_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the search index and vectors as posts arrive."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark)
    raw_df = inputs.table("raw_posts")
    encoder = inputs.encoder()
    replay(
        raw_df,
        lambda stream: posts.maintain_serving(
            warehouse, stream, encoder, RUN_TIMESTAMP
        ),
    )
    serving = warehouse.serving.snapshot()
    return (
        indexed_posts(serving)
        .join(serving.table("vectors"), "post_id", "left")
        .select(
            "post_id",
            "lexemes",
            "n_positions",
            to_text("embedding").alias("embedding_text"),
        )
    )


def stream_community_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily scrape counts per community, tracking duplicates and late arrivals."""
    warehouse = Warehouse(spark)
    raw_df = read_table(spark, data_dir, "raw_posts")
    replay(raw_df, lambda stream: posts.maintain_activity_counts(warehouse, stream))
    return warehouse.store("activity").table("daily_counts")


def stream_saved_search_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match incoming posts against saved queries, keeping one alert per query and post."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark)
    raw_df = inputs.table("raw_posts")
    queries = inputs.table("search_queries")
    replay(
        raw_df, lambda stream: search.watch_saved_searches(warehouse, stream, queries)
    )
    return warehouse.store("alerts").table("alerts")


def stream_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the corpus once, then run hybrid search for incoming requests."""
    inputs = Inputs(spark, data_dir)
    warehouse = ensure_searchable_warehouse(inputs, None)
    encoder = inputs.encoder()
    requests = inputs.table("search_requests")
    replay(requests, lambda stream: search.serve_requests(warehouse, stream, encoder))
    return warehouse.store("requests").table("answers")


def stream_label_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each incoming annotation file to a new label log exactly once."""
    warehouse = Warehouse(spark)
    files = read_table(spark, data_dir, "label_files")
    replay(
        files, lambda stream: labels.ingest_label_files(warehouse, stream, MIXED_FILES)
    )
    return label_log(warehouse)


def stream_label_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each item's consensus label as annotators add or revise votes."""
    warehouse = Warehouse(spark)
    events = read_table(spark, data_dir, "label_history")
    replay(events, lambda stream: labels.maintain_consensus(warehouse, stream))
    return warehouse.store("consensus").table("consensus")
