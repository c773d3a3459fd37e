"""Incrementally merge newly scraped rows into the stored layers.

Only changed rows are written, and only the buckets that contain an incoming id are read.
Both merges write to an open transaction, so the caller controls what else is in the same commit.
Merges are idempotent.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.functions.cells import utc_timestamp_literal
from postlake.functions.text import post_text
from postlake.operators import lexicon
from postlake.operators.embeddings import encode_posts
from postlake.operators.encoders import Encoder
from postlake.operators.silver import to_silver_posts, select_upserts
from postlake.plans.build import overwrite_serving
from postlake.plans.embed import require_same_encoder
from postlake.scaling import MeasuredFrame, checkpoint
from postlake.schemas import VECTORS_SCHEMA
from postlake.sources.store import Transaction, BucketSpec
from postlake.sources.tables import create_empty_table

_MERGE_KEY = ["post_id"]


def merge_silver(silver: Transaction, bronze: DataFrame) -> DataFrame:
    """Upsert bronze rows into silver, and return ``(post_id, action)`` for each insert or update."""
    incoming_posts = to_silver_posts(bronze)
    if not silver.has("posts"):
        silver.replace(
            "posts", incoming_posts, findable=_bucket_by_post_id(incoming_posts)
        )
        return silver.table("posts").selectExpr("post_id", "'inserted' AS action")
    changes = checkpoint(select_upserts(_make_post_lookup(silver), incoming_posts))
    silver.upsert("posts", changes, _MERGE_KEY, findable=_bucket_by_post_id(changes))
    return changes.selectExpr("post_id", "IF(is_new, 'inserted', 'updated') AS action")


def merge_serving(
    serving: Transaction,
    bronze: DataFrame,
    encoder: Encoder | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Upsert bronze rows into the serving posts, and keep the index and vectors in sync.

    Only posts whose text is new or changed are analysed and encoded; they are returned as
    ``(post_id, action)``. Without an encoder, their vectors are deleted rather than left stale.
    """
    if encoder is not None:
        require_same_encoder(serving, encoder)
    if serving.has("posts"):
        with _bucket_by_post_id(bronze).aligned(bronze.sparkSession):
            text_changed = _upsert_posts(serving, to_silver_posts(bronze))
    else:
        overwrite_serving(serving, to_silver_posts(bronze), grouped=True)
        text_changed = serving.table("posts").withColumn("action", F.lit("new"))

    if encoder is not None:
        vectors = encode_posts(text_changed, encoder, utc_timestamp_literal(run_time))
        serving.upsert(
            "vectors",
            vectors,
            _MERGE_KEY,
            findable=_bucket_by_post_id(text_changed, grouped=True),
        )
        serving.settings["encoder"] = encoder.name
    elif serving.has("vectors"):
        serving.upsert(
            "vectors",
            create_empty_table(serving.spark, VECTORS_SCHEMA),
            _MERGE_KEY,
            keys=text_changed,
        )
    return text_changed.select("post_id", "action")


def _upsert_posts(serving: Transaction, incoming_posts: DataFrame) -> DataFrame:
    """Upsert posts and index entries, and return the posts whose text is new or changed."""
    action = F.when(F.col("is_new"), "new").when(
        post_text() != post_text("previous.title_clean", "previous.text_clean"),
        "changed",
    )
    upserts = select_upserts(
        _make_post_lookup(serving), incoming_posts, with_previous=True
    )
    changes = checkpoint(upserts.withColumn("action", action))
    text_changed = changes.filter("action IS NOT NULL")
    text_unchanged = changes.filter("action IS NULL")
    if "lexical" in changes.select("previous.*").columns:
        text_changed = checkpoint(lexicon.analyse_posts(text_changed.drop("previous")))
        text_unchanged = text_unchanged.select(
            "*", "previous.n_tokens", "previous.lexical"
        ).drop("previous")
    if serving.has("postings"):
        n_buckets = serving.settings["term_buckets"]
        postings = lexicon.with_term_bucket(lexicon.postings(text_changed), n_buckets)
        serving.upsert("postings", postings, _MERGE_KEY, keys=text_changed)
    bucket_spec = _bucket_by_post_id(changes, grouped=True)
    serving.upsert(
        "posts",
        text_changed.unionByName(text_unchanged),
        _MERGE_KEY,
        findable=bucket_spec,
    )
    return text_changed


def _make_post_lookup(txn: Transaction) -> Callable[[MeasuredFrame], DataFrame]:
    return lambda post_ids: txn.lookup("posts", post_ids, "post_id")


def _bucket_by_post_id(df: DataFrame, grouped: bool = False) -> BucketSpec:
    return BucketSpec("post_id", df.count(), grouped)
