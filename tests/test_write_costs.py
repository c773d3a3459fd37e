"""Tests that writing a layer does not reshuffle rows that are already correctly partitioned."""

import gzip
import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from postlake.functions.cells import utc_timestamp_literal
from postlake.operators.bronze import parse_raw_posts
from postlake.plans.build import build, overwrite_serving, refresh_silver
from postlake.plans.merge import merge_serving
from postlake.plans.warehouse import Warehouse
from postlake.scaling import hash_bucket, checkpoint_and_measure
from postlake.session import setting
from postlake.sources.store import BUCKET_ROWS_SETTING, Store
from tests.event_log import logged
from tests.support import CLOCK, MAY, frame, make_raw_post, raw_posts, rows

N_POSTS = 3000


@pytest.fixture(scope="module", autouse=True)
def sixteen_buckets(spark):
    with setting(spark, {BUCKET_ROWS_SETTING: "200"}):
        yield


@pytest.fixture(scope="module")
def built(spark, sixteen_buckets):
    warehouse = Warehouse(spark)
    posts = (make_raw_post(f"p{n}", selftext=f"soil w{n}") for n in range(N_POSTS))
    build(warehouse, raw_posts(spark, *posts))
    return warehouse


def test_refresh_silver_shuffles_once_and_writes_one_file_per_bucket(
    spark, built, tmp_path
):
    with logged(spark, tmp_path / "events") as metrics:
        assert refresh_silver(built) == N_POSTS
    assert metrics.all_rows_shuffled() == N_POSTS
    assert len(built.silver.table("posts").inputFiles()) == 16


def test_overwrite_serving_writes_and_indexes_bucketed_posts_without_shuffle(
    spark, built, tmp_path
):
    txn = built.serving.draft()
    posts_df = built.silver.table("posts")
    with logged(spark, tmp_path / "events") as metrics:
        overwrite_serving(txn, posts_df, at_most=N_POSTS, grouped=True)
    assert metrics.all_rows_shuffled() == 0
    assert len(txn.table("posts").inputFiles()) == 16
    assert txn.table("postings").filter("lexeme = 'soil'").count() == N_POSTS
    for file in txn.table("postings").inputFiles():
        lexemes = pq.read_table(file, columns=["lexeme"])["lexeme"].to_pylist()
        assert lexemes == sorted(lexemes)


def test_lookup_finds_buckets_when_manifest_omits_hash_function(spark, tmp_path):
    keys_df = frame(spark, [(f"k{n}",) for n in range(100)], "key string")
    bucketed_df = keys_df.withColumn("key_bucket", hash_bucket("key", 16)).coalesce(1)
    bucketed_df.write.partitionBy("key_bucket").parquet(str(tmp_path / "data/keys"))
    part_metadata = {
        "folder": "data/keys",
        "rows": 100,
        "bucketed_by": "key",
        "buckets": 16,
    }
    table_metadata = {
        "schema": keys_df.schema.jsonValue(),
        "layout": None,
        "parts": [part_metadata],
    }
    (tmp_path / "manifests").mkdir()
    manifest = json.dumps({"version": 1, "tables": {"keys": table_metadata}})
    (tmp_path / "manifests/000000000001.json").write_text(manifest)
    lookup_keys = checkpoint_and_measure(keys_df.filter("key IN ('k1', 'k2')"))
    result_df = (
        Store(spark, str(tmp_path)).snapshot().lookup("keys", lookup_keys, "key")
    )
    assert rows(result_df) == [("k1",), ("k2",)]


def test_merge_serving_shuffles_new_posts_once(spark, built, tmp_path):
    post_ids = ["p1", "p2", *(f"unseen{n}" for n in range(1000))]
    incoming_posts = (
        make_raw_post(post_id, selftext="compost", ingested_at=MAY)
        for post_id in post_ids
    )
    bronze_df = parse_raw_posts(
        raw_posts(spark, *incoming_posts), utc_timestamp_literal(CLOCK)
    )
    no_auto_broadcast = setting(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    with no_auto_broadcast, logged(spark, tmp_path / "events") as metrics:
        changes_df = merge_serving(txn := built.serving.draft(), bronze_df)
    assert metrics.all_rows_shuffled() < len(post_ids) + 50
    merged_df = txn.table("posts").filter("text_clean = 'compost'")
    assert (
        rows(changes_df, "post_id")
        == rows(merged_df, "post_id")
        == sorted(zip(post_ids))
    )
    assert txn.count("posts") == N_POSTS + 1000
