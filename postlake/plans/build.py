"""The build command: load scraped posts into bronze, silver, an export and a searchable serving layer.

Each step reads the stored output of the previous step and commits its own result atomically, so an
interrupted build can safely be rerun.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from postlake.functions.cells import utc_timestamp_literal
from postlake.operators import bronze, lexicon
from postlake.operators.quality import require_primary_key
from postlake.operators.silver import to_silver_posts
from postlake.plans.export import export_silver
from postlake.plans.warehouse import Warehouse
from postlake.sources.sheets import decode_sheets, fail_on_rejected_files
from postlake.sources.store import Transaction, BucketSpec, PartitionSpec
from postlake.sources.uploads import contains_uploads

log = logging.getLogger(__name__)

EXPORT_CODEC_SETTING = "spark.postlake.buildExportCompression"


def build(
    warehouse: Warehouse,
    source: DataFrame,
    run_time: datetime | None = None,
    strict: bool = False,
    aliases: Mapping[str, str] | None = None,
) -> dict[str, int]:
    """Rebuild every post layer from raw rows or uploaded files, and return their row counts.

    Existing vectors are dropped so that none are stale. Labels are unchanged. ``aliases`` maps
    additional file headers to post columns, for example ``{"body": "selftext"}``.
    """
    counts = {"bronze_rows": load_bronze(warehouse, source, run_time, strict, aliases)}
    counts["silver_rows"] = refresh_silver(warehouse)
    export_silver(
        warehouse, compression=warehouse.spark.conf.get(EXPORT_CODEC_SETTING, "gzip")
    )
    counts["serving_rows"] = refresh_serving(warehouse)
    return counts


def load_bronze(
    warehouse: Warehouse,
    source: DataFrame,
    run_time: datetime | None = None,
    strict: bool = False,
    aliases: Mapping[str, str] | None = None,
) -> int:
    """Overwrite bronze with parsed raw rows, or with the rows of uploads that pass validation.

    If ``strict`` is set, a load with no rows raises an error instead of emptying the warehouse.
    """
    with warehouse.bronze.draft() as txn:
        txn.clear()
        if contains_uploads(source):
            validated_sheets = bronze.validate_post_sheets(
                decode_sheets(source), aliases
            )
            txn.replace(
                "refused_files", bronze.get_rejected_post_files(validated_sheets)
            )
            rows = bronze.extract_posts_from_sheets(
                validated_sheets, utc_timestamp_literal(run_time)
            )
        else:
            rows = bronze.parse_raw_posts(source, utc_timestamp_literal(run_time))
        n_rows = txn.replace("posts", rows)
        n_rejected = txn.count("refused_files")
        if strict and not n_rows:
            if n_rejected:
                fail_on_rejected_files(txn.table("refused_files"))
            raise ValueError("the input holds no posts")
    log.info("bronze holds %d rows; %d files were refused", n_rows, n_rejected)
    return n_rows


def refresh_silver(warehouse: Warehouse, bronze_posts: DataFrame | None = None) -> int:
    """Rebuild silver from the stored bronze table, or from ``bronze_posts`` if given."""
    if bronze_posts is None:
        snapshot = warehouse.bronze.snapshot()
        bronze_posts = snapshot.table("posts")
        bucket_spec = snapshot.findable_like("posts", "post_id", grouped=True)
    else:
        bucket_spec = BucketSpec("post_id", bronze_posts.count(), grouped=True)
    with warehouse.silver.draft() as txn:
        n_posts = txn.replace(
            "posts", to_silver_posts(bronze_posts), findable=bucket_spec
        )
    log.info("silver holds %d posts", n_posts)
    return n_posts


def refresh_serving(
    warehouse: Warehouse, posts: DataFrame | None = None, indexed: bool = True
) -> int:
    """Rebuild the serving layer from the stored silver table, or from silver ``posts`` if given.

    Null or duplicate ids fail the load. Set ``indexed`` to False if only vectors will be served.
    """
    is_stored = posts is None
    posts = warehouse.silver.table("posts") if is_stored else posts
    require_primary_key(posts)
    with warehouse.serving.draft() as serving:
        n_posts = overwrite_serving(serving, posts, indexed, grouped=is_stored)
    log.info("serving holds %d posts", n_posts)
    return n_posts


def overwrite_serving(
    serving: Transaction,
    posts: DataFrame,
    indexed: bool = True,
    at_most: int | None = None,
    grouped: bool = False,
) -> int:
    """Clear the serving layer and write the posts and their index in the given transaction.

    The post count determines the layout. If counting is costly, pass an upper bound as ``at_most``.
    Posts that are already ``grouped`` by id, as defined by :class:`BucketSpec`, are not shuffled.
    """
    serving.clear()
    bucket_spec = BucketSpec(
        "post_id", posts.count() if at_most is None else at_most, grouped
    )
    serving_posts = lexicon.analyse_posts(posts) if indexed else posts
    n_posts = serving.replace("posts", serving_posts, findable=bucket_spec)
    if indexed:
        n_buckets = serving.settings["term_buckets"] = lexicon.choose_term_bucket_count(
            n_posts
        )
        postings = lexicon.with_term_bucket(
            lexicon.postings(serving.table("posts")), n_buckets
        )
        with bucket_spec.aligned(serving.spark):
            serving.replace(
                "postings",
                postings,
                PartitionSpec("term_bucket", n_buckets, sort_by="lexeme"),
            )
    return n_posts
