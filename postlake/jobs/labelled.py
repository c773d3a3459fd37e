"""Jobs that join the label log to posts, communities and search results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlake.jobs.inputs import Inputs
from postlake.operators import communities, consensus, ranking, search_reports
from postlake.operators.embeddings import get_latest_vectors
from postlake.operators.matching import match_posts
from postlake.scaling import checkpoint_and_measure


def labelled_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text and consensus labels of each post with at least one consensus label."""
    inputs = Inputs(spark, data_dir)
    labels = checkpoint_and_measure(
        consensus.group_labels_by_post(inputs.table("label_history"))
    )
    return (
        inputs.silver_among(labels)
        .join(labels.frame.filter("size(labels) > 0"), "post_id")
        .select(
            "post_id", "subreddit", "created_utc", "title_clean", "text_clean", "labels"
        )
    )


def orphan_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled ids that are missing from silver, with the likely intended post id."""
    inputs = Inputs(spark, data_dir)
    return consensus.find_orphan_labels(inputs.table("label_history"), inputs.silver())


def community_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report text, embedding, search and label coverage per community."""
    inputs = Inputs(spark, data_dir)
    vectors = get_latest_vectors(inputs.table("post_vectors"))
    return communities.compute_coverage(
        inputs.silver(), vectors, inputs.table("label_history")
    )


def label_shares_by_community(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each community's consensus label distribution, with mean engagement per label."""
    inputs = Inputs(spark, data_dir)
    labels = checkpoint_and_measure(
        consensus.get_undisputed_labels(inputs.table("label_history"))
    )
    return communities.compute_label_distribution(
        inputs.silver_among(labels), labels.frame
    )


def search_results_with_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hybrid search results enriched with each post's consensus labels."""
    inputs = Inputs(spark, data_dir)
    candidates = inputs.candidates()
    top_results = ranking.fuse_scores(candidates.scores).filter(
        f"rank <= {ranking.DEFAULT_TOP_K}"
    )
    results = ranking.with_post_text(
        checkpoint_and_measure(top_results), inputs.silver_among
    )
    labels = consensus.group_labels_by_post(inputs.table("label_history"))
    return results.join(labels, "post_id", "left").selectExpr(
        "query_id",
        "rank",
        "post_id",
        "title",
        "hybrid",
        "coalesce(labels, array()) AS labels",
        "coalesce(n_disputed, 0) AS n_disputed",
    )


def search_label_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the consensus label distribution across all posts matching each saved query."""
    inputs = Inputs(spark, data_dir)
    matches = match_posts(inputs.silver(), inputs.query_terms())
    labels = consensus.get_undisputed_labels(inputs.table("label_history"))
    return search_reports.compute_label_breakdown(matches, labels)
