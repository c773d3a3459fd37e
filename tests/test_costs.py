"""Search and merge costs must scale with the matched or incoming rows, not with table size."""

import pytest

from postlake.functions.cells import utc_timestamp_literal
from postlake.operators.bronze import parse_raw_posts
from postlake.operators.encoders import TokenEncoder
from postlake.plans.build import build
from postlake.plans.embed import embed
from postlake.plans.merge import merge_serving, merge_silver
from postlake.plans.warehouse import Warehouse
from postlake.schemas import INPUT_SCHEMAS, LABEL_EVENTS_SCHEMA
from postlake.session import setting
from postlake.sources.store import BUCKET_ROWS_SETTING
from postlake.streaming.labels import maintain_consensus
from tests.event_log import logged
from tests.support import (
    CLOCK,
    MAY,
    frame,
    make_label_event,
    label_events,
    make_raw_post,
    raw_posts,
    rows,
)

N_POSTS = 12_000


@pytest.fixture(scope="module", autouse=True)
def small_buckets_and_no_automatic_broadcasts(spark):
    with setting(
        spark,
        {BUCKET_ROWS_SETTING: "200", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        yield


@pytest.fixture(scope="module")
def encoder(spark):
    return TokenEncoder(
        frame(spark, [("soil", [1.0, 0.0])], INPUT_SCHEMAS["token_vectors"])
    )


@pytest.fixture(scope="module")
def large(spark, encoder, small_buckets_and_no_automatic_broadcasts):
    """Build a warehouse in which each of the words w0 to w999 appears in twelve posts."""
    warehouse = Warehouse(spark)
    posts = (
        make_raw_post(f"p{n}", selftext=f"soil w{n % 1000}") for n in range(N_POSTS)
    )
    build(warehouse, raw_posts(spark, *posts))
    embed(warehouse, encoder)
    return warehouse


def test_small_merge_avoids_full_table_shuffle_and_text_scan(
    spark, large, encoder, tmp_path
):
    incoming_posts = (
        make_raw_post(post_id, selftext="new", ingested_at=MAY)
        for post_id in ("p1", "p2", "unseen")
    )
    bronze_df = parse_raw_posts(
        raw_posts(spark, *incoming_posts), utc_timestamp_literal(CLOCK)
    )
    with logged(spark, tmp_path / "silver") as metrics:
        actions = rows(merge_silver(large.silver.draft(), bronze_df))
    assert actions == [("p1", "updated"), ("p2", "updated"), ("unseen", "inserted")]
    assert metrics.rows_shuffled() < 10 and metrics.rows_scanned("text_clean") == 0

    with logged(spark, tmp_path / "serving") as metrics:
        merge_serving(serving := large.serving.draft(), bronze_df, encoder)
    assert (
        metrics.rows_shuffled() < 10
        and metrics.rows_scanned("text_clean") < N_POSTS / 20
    )
    assert serving.count("posts") == serving.count("vectors") == N_POSTS + 1


def test_small_vote_batch_scans_few_existing_votes(spark, warehouse, tmp_path):
    def process_batch(*events):
        label_events(spark, *events).write.mode("append").parquet(
            input_dir := str(tmp_path / "inbox")
        )
        stream_df = spark.readStream.schema(LABEL_EVENTS_SCHEMA).parquet(input_dir)
        maintain_consensus(warehouse, stream_df).awaitTermination()

    process_batch(*(make_label_event(f"p{n}", "kim", "a") for n in range(N_POSTS)))
    with logged(spark, tmp_path / "events") as metrics:
        process_batch(make_label_event("p1", "lee", "a"))
    assert (
        metrics.rows_shuffled() < 10
        and metrics.rows_scanned("label_value") < N_POSTS / 20
    )
    consensus_df = warehouse.store("consensus").table("consensus")
    assert rows(consensus_df.filter("n_votes > 1"), "item_id", "n_votes") == [("p1", 2)]


def test_embedding_shuffles_each_vector_once(spark, large, encoder, tmp_path):
    with logged(spark, tmp_path / "events") as metrics:
        assert embed(large, encoder) == N_POSTS
    # Only the vectors and the serving post IDs are shuffled.
    assert metrics.all_rows_shuffled() <= 2 * N_POSTS
