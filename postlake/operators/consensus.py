"""Latest votes, consensus labels and audits derived from the append-only label log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlake.functions.scores import fraction_of_group

ITEM_TASK_KEY = ("item_type", "item_id", "task_name")
VOTE_KEY = (*ITEM_TASK_KEY, "annotator_id")
VOTE_PRECEDENCE = ("created_at", "label_value", "guideline_ver")


def get_latest_labels(events: DataFrame) -> DataFrame:
    """Return the latest label per annotator, item and task. Null annotator IDs count as one."""
    return (
        events.groupBy(*VOTE_KEY)
        .agg(
            F.max(F.struct(*VOTE_PRECEDENCE)).alias("latest"),
            F.count("*").alias("n_events"),
            F.count_distinct("label_value").alias("n_values"),
        )
        .selectExpr(
            *VOTE_KEY,
            "latest.label_value",
            "latest.guideline_ver",
            "latest.created_at",
            "n_events",
            "n_values",
        )
    )


def get_latest_votes(events: DataFrame) -> DataFrame:
    """Return :func:`get_latest_labels` without the counts.

    The output can be unioned with newer events and passed back in for incremental updates.
    """
    return get_latest_labels(events).drop("n_events", "n_values")


def majority_vote(votes: DataFrame) -> DataFrame:
    """Return the most frequent label per item and task, or null on a tie."""
    vote_counts = votes.groupBy(*ITEM_TASK_KEY, "label_value").agg(
        F.count("*").alias("n")
    )
    return (
        vote_counts.groupBy(*ITEM_TASK_KEY)
        .agg(
            F.expr("min_by(label_value, (-n, label_value)) AS first_leader"),
            F.expr("max_by(label_value, (n, label_value)) AS last_leader"),
            F.sum("n").alias("n_votes"),
            F.count("*").alias("n_values"),
            F.max("n").alias("top_votes"),
        )
        .selectExpr(
            *ITEM_TASK_KEY,
            "IF(first_leader = last_leader, first_leader, NULL) AS label_value",
            "n_votes",
            "n_values",
            "top_votes",
        )
    )


def compute_post_consensus(events: DataFrame) -> DataFrame:
    """Return ``(post_id, task_name, label_value)`` for labelled posts. Ties get a null value."""
    consensus = majority_vote(get_latest_votes(events.filter("item_type = 'post'")))
    return consensus.selectExpr("item_id AS post_id", "task_name", "label_value")


def get_undisputed_labels(events: DataFrame) -> DataFrame:
    """Return the rows of :func:`compute_post_consensus` with a non-null label."""
    return compute_post_consensus(events).filter("label_value IS NOT NULL")


def group_labels_by_post(events: DataFrame) -> DataFrame:
    """Collect each labelled post's consensus ``labels`` in task order and count disputed tasks."""
    labels_sql = "collect_list(struct(task_name, label_value)) FILTER (WHERE label_value IS NOT NULL)"
    return (
        compute_post_consensus(events)
        .groupBy("post_id")
        .agg(
            F.expr(f"sort_array({labels_sql}) AS labels"),
            F.expr("int(count_if(label_value IS NULL)) AS n_disputed"),
        )
    )


def summarise_loads(events: DataFrame) -> DataFrame:
    """Report each load's size, its count of previously seen events and the cumulative log size."""
    loads = events.groupBy("run_id").agg(
        F.min("created_at").alias("loaded_at"),
        F.count("*").alias("n_events"),
        F.count_distinct("item_type", "item_id").alias("n_items"),
        F.count_distinct("task_name").alias("n_tasks"),
    )
    vote_window = Window.partitionBy(*VOTE_KEY, "label_value").orderBy("created_at")
    first_seen_counts = (
        events.groupBy(*VOTE_KEY, "label_value", "created_at", "run_id")
        .agg(F.count("*").alias("n"))
        .withColumn("age", F.rank().over(vote_window))
        .filter("age = 1")
        .groupBy("run_id")
        .agg(F.sum("n").alias("n_first"))
    )
    summary = loads.join(first_seen_counts, "run_id", "left").withColumn(
        "n_seen_before", F.expr("n_events - coalesce(n_first, 0)")
    )
    return _with_running_total(summary.drop("n_first"))


def _with_running_total(loads: DataFrame) -> DataFrame:
    """Add the running total of events. Loads are partitioned by day, so the single-partition
    window only processes one total per calendar day."""
    dated_loads = loads.withColumn("day", F.to_date("loaded_at"))
    prior_days_window = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    daily_offsets = (
        dated_loads.groupBy("day")
        .agg(F.sum("n_events").alias("n"))
        .select("day", F.zeroifnull(F.sum("n").over(prior_days_window)).alias("before"))
    )
    day_window = Window.partitionBy("day").orderBy("loaded_at", "run_id")
    running_total = F.col("before") + F.sum("n_events").over(day_window)
    return dated_loads.join(daily_offsets, "day").select(
        *loads.columns, running_total.alias("log_events")
    )


def compare_guideline_versions(
    events: DataFrame, old_version: str, new_version: str
) -> DataFrame:
    """Count label transitions for items one annotator labelled under both guideline versions."""

    def get_latest_value(version: str):
        event = F.when(
            F.col("guideline_ver") == version, F.struct("created_at", "label_value")
        )
        return F.max(event)["label_value"]

    return (
        events.filter(
            F.col("annotator_id").isNotNull()
            & F.col("guideline_ver").isin(old_version, new_version)
        )
        .groupBy(*VOTE_KEY)
        .agg(
            get_latest_value(old_version).alias("old_value"),
            get_latest_value(new_version).alias("new_value"),
        )
        .filter("old_value IS NOT NULL AND new_value IS NOT NULL")
        .groupBy("task_name", "old_value", "new_value")
        .agg(F.count("*").alias("n_labels"))
        .withColumn(
            "share",
            fraction_of_group("n_labels", Window.partitionBy("task_name", "old_value")),
        )
    )


def find_orphan_labels(events: DataFrame, posts: DataFrame) -> DataFrame:
    """Find labelled IDs with no matching post, suggesting a match that ignores case and padding."""
    labelled = (
        events.filter("item_type = 'post'")
        .groupBy("item_id")
        .agg(
            F.count("*").alias("n_events"),
            F.count_distinct("annotator_id").alias("n_annotators"),
            F.max("created_at").alias("last_labelled"),
        )
    )
    normalised_ids = posts.groupBy(F.expr("lower(trim(post_id)) AS folded")).agg(
        F.min("post_id").alias("likely_post_id")
    )
    return (
        labelled.join(posts.selectExpr("post_id AS item_id"), "item_id", "left_anti")
        .join(normalised_ids, F.expr("lower(trim(item_id)) = folded"), "left")
        .drop("folded")
    )
