"""Streaming jobs that match saved queries against new posts and serve search requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postlake.functions.cells import utc_timestamp_literal
from postlake.operators.bronze import parse_raw_posts
from postlake.operators.encoders import Encoder
from postlake.operators.matching import match_posts, prepare_queries, with_cover_density
from postlake.operators.silver import clean_posts, drop_null_ids
from postlake.plans.search import open_corpus, record_answers
from postlake.plans.warehouse import Warehouse
from postlake.sources.store import Transaction
from postlake.streaming.runner import start_stream


def watch_saved_searches(
    warehouse: Warehouse,
    raw_df: DataFrame,
    queries_df: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update ``alerts`` in the ``alerts`` store.

    The table has one row per query and post where any version of the post matched.
    """
    posts_df = clean_posts(
        drop_null_ids(parse_raw_posts(raw_df, utc_timestamp_literal()))
    )
    alerts_df = (
        with_cover_density(
            match_posts(posts_df, prepare_queries(queries_df), "ingested_at")
        )
        .groupBy("query_id", "post_id")
        .agg(F.min("ingested_at").alias("first_seen"), F.max("bm25").alias("best_bm25"))
    )

    def upsert_batch(txn: Transaction, batch_df: DataFrame) -> None:
        txn.upsert("alerts", batch_df, ["query_id", "post_id"])

    return start_stream(
        alerts_df, warehouse.store("alerts"), "posts", upsert_batch, trigger_interval
    )


def serve_requests(
    warehouse: Warehouse,
    requests_df: DataFrame,
    encoder: Encoder,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Run requests against the current serving layer and save results to the ``requests`` store."""

    def process_requests(txn: Transaction, batch_df: DataFrame) -> None:
        record_answers(txn, open_corpus(warehouse, encoder), batch_df, encoder)

    return start_stream(
        requests_df,
        warehouse.store("requests"),
        "requests",
        process_requests,
        trigger_interval,
    )
