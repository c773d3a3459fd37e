"""How far annotators agree, beyond chance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlake.operators.consensus import ITEM_TASK_KEY
from postlake.scaling import (
    MeasuredFrame,
    hash_bucket,
    checkpoint,
    checkpoint_and_measure,
)

VOTES_PER_BLOCK = 256


def cohen_kappa(votes: DataFrame, votes_per_block: int = VOTES_PER_BLOCK) -> DataFrame:
    """Cohen's kappa per task for every two named annotators who share an item.

    Two votes on one item are counted into their annotators' totals in the task that finds them,
    so only those totals are shuffled. The voters of a crowded item, such as a test post that goes
    to everyone, are split into blocks that meet in different tasks.
    """
    named = checkpoint(
        votes.filter("annotator_id IS NOT NULL").select(
            *ITEM_TASK_KEY, "annotator_id", "label_value"
        )
    )
    blocked = (
        find_hot_items(named, votes_per_block)
        .join_to(named, ITEM_TASK_KEY, "left", salt_by="annotator_id")
        .fillna({"n_blocks": 1})
        .withColumn("own", hash_bucket("annotator_id", F.col("n_blocks")))
        .withColumn("other", F.expr("explode(sequence(0, n_blocks - 1))"))
    )
    first, second = (
        blocked.selectExpr(
            *ITEM_TASK_KEY,
            f"own AS block_{side}",
            f"other AS block_{partner}",
            f"annotator_id AS annotator_{side}",
            f"label_value AS value_{side}",
        )
        for side, partner in ("ab", "ba")
    )
    pair = ("task_name", "annotator_a", "annotator_b")
    return (
        first.join(second, [*ITEM_TASK_KEY, "block_a", "block_b"])
        .filter("annotator_a < annotator_b")
        .selectExpr(
            *pair,
            "value_a = value_b AS agree",
            "posexplode(array(value_a, value_b)) AS (side, value)",
        )
        .groupBy(*pair, "value")
        .agg(
            F.expr("count_if(side = 0) AS by_a"),
            F.expr("count_if(side = 1) AS by_b"),
            F.expr("count_if(side = 0 AND agree) AS by_both"),
        )
        .groupBy(*pair)
        .agg(
            F.sum("by_a").alias("n_items"),
            F.sum("by_both").alias("n_agree"),
            F.expr("sum(double(by_a) * by_b) AS chance"),
        )
        .selectExpr(
            *pair,
            "n_items",
            "n_agree",
            "try_divide(double(n_items) * n_agree - chance, double(n_items) * n_items - chance)"
            " AS kappa",
        )
    )


def krippendorff_alpha(votes: DataFrame) -> DataFrame:
    """Krippendorff's alpha for nominal data per task, over items with two or more named votes.

    Differing pairs are counted from each item's tally, never listed.
    """
    tally = (
        votes.filter("annotator_id IS NOT NULL")
        .groupBy(*ITEM_TASK_KEY, "label_value")
        .agg(F.count("*").alias("n"))
    )
    item = Window.partitionBy(*ITEM_TASK_KEY)
    return (
        tally.withColumns(
            {"m": F.sum("n").over(item), "first": F.min("label_value").over(item)}
        )
        .filter("m >= 2")
        .groupBy("task_name", "label_value")
        .agg(
            F.expr("count_if(label_value = first) AS items"),
            F.sum("n").alias("votes"),
            F.expr("sum(double(n) * (m - n) / (m - 1)) AS disagreement"),
        )
        .groupBy("task_name")
        .agg(
            F.sum("items").alias("n_items"),
            F.sum("votes").alias("n_votes"),
            F.sum("disagreement").alias("observed"),
            F.expr("pow(sum(votes), 2) - sum(pow(votes, 2)) AS expected"),
        )
        .selectExpr(
            "task_name",
            "n_items",
            "n_votes",
            "try_divide(expected - (n_votes - 1) * observed, expected) AS alpha",
        )
    )


def find_hot_items(votes: DataFrame, votes_per_block: int) -> MeasuredFrame:
    """The items and tasks with more than one block of votes, with their ``n_blocks``."""
    blocks = F.expr(f"int(ceil(count(*) / {votes_per_block})) AS n_blocks")
    return checkpoint_and_measure(
        votes.groupBy(*ITEM_TASK_KEY).agg(blocks).filter("n_blocks > 1")
    )
