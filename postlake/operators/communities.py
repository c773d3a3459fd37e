"""Per-subreddit aggregates of posts and their labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlake.functions.scores import fraction_of_group
from postlake.operators.lexicon import has_lexemes


def compute_coverage(
    posts: DataFrame, vectors: DataFrame, events: DataFrame
) -> DataFrame:
    """Count the posts in each subreddit that have a body, lexemes, an embedding or labels."""
    post_flags = posts.select(
        "post_id",
        "subreddit",
        F.col("text_clean").isNotNull().alias("has_body"),
        has_lexemes().alias("indexed"),
    )
    post_events = events.filter("item_type = 'post'")
    labelled = post_events.selectExpr("item_id AS post_id", "true AS labelled")
    return (
        post_flags.join(
            vectors.selectExpr("post_id", "true AS embedded"), "post_id", "left"
        )
        .join(labelled.distinct(), "post_id", "left")
        .groupBy("subreddit")
        .agg(
            F.count("*").alias("n_posts"),
            F.count_if("has_body").alias("n_with_body"),
            F.count_if("indexed").alias("n_indexed"),
            F.count_if("embedded").alias("n_embedded"),
            F.expr("count_if(indexed AND embedded) AS n_searchable"),
            F.count_if("labelled").alias("n_labelled"),
        )
    )


def compute_label_distribution(
    posts: DataFrame, consensus_labels: DataFrame
) -> DataFrame:
    """Compute label shares per subreddit and task, with mean post score and comment count."""
    return (
        posts.join(consensus_labels, "post_id")
        .groupBy("subreddit", "task_name", "label_value")
        .agg(
            F.count("*").alias("n_posts"),
            F.avg("score").alias("mean_score"),
            F.avg("num_comments").alias("mean_comments"),
        )
        .select(
            "subreddit",
            "task_name",
            "label_value",
            "n_posts",
            fraction_of_group(
                "n_posts", Window.partitionBy("subreddit", "task_name")
            ).alias("share"),
            "mean_score",
            "mean_comments",
        )
    )
