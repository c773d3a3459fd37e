"""Label aggregation weighted by annotator reliability (Dawid and Skene, 1979).

Each confusion matrix entry is keyed by task, annotator (``voter``) and observed label (``said``).
Its ``evidence`` holds one value per class of the task, and an item's class probabilities ``p`` are
derived from the summed evidence of its votes. For tasks with many classes, such as free-text tasks,
the classes are split into shards (``shelf``), each with its own rows, to keep row size bounded.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlake.operators.agreement import VOTES_PER_BLOCK, find_hot_items
from postlake.operators.consensus import ITEM_TASK_KEY
from postlake.scaling import (
    MeasuredFrame,
    hash_bucket,
    checkpoint,
    checkpoint_and_measure,
    get_shuffle_partitions,
)
from postlake.session import setting

SMOOTHING = 0.1
CLASSES_PER_SHARD = 128

_CONFUSION_KEY = ("task_name", "voter", "said")


def dawid_skene(
    votes: DataFrame,
    iterations: int = 10,
    votes_per_block: int = VOTES_PER_BLOCK,
    classes_per_shelf: int = CLASSES_PER_SHARD,
) -> DataFrame:
    """Jointly estimate the true labels and annotator error rates for all tasks.

    Only the confusion table is carried between iterations. It grows with the number of annotators,
    so its measured size determines the join strategy.
    """
    voter_expr = "coalesce('named ' || annotator_id, 'unnamed') AS voter"
    observed_votes = checkpoint(
        votes.selectExpr(*ITEM_TASK_KEY, voter_expr, "label_value AS said")
    )
    class_shards = checkpoint_and_measure(
        _shard_classes(observed_votes, classes_per_shelf)
    )
    vote_blocks = _VoteBlocks.of(observed_votes, votes_per_block)

    # Initialise evidence as a one-hot encoding of each vote; later iterations use log likelihoods.
    one_hot_expr = "transform(classes, class -> double(class = said AND voter != 'prior')) AS evidence"
    confusion_entries = class_shards.join_to(
        vote_blocks.statements, "task_name", salt_by="voter"
    )
    initial_evidence = checkpoint_and_measure(
        confusion_entries.selectExpr(*_CONFUSION_KEY, "shelf", one_hot_expr)
    )
    posteriors = vote_blocks.weigh(initial_evidence, F.col("evidence"))
    for _ in range(iterations):
        odds = F.expr("transform(evidence, log_odds -> exp(log_odds - strongest))")
        posteriors = vote_blocks.weigh(
            checkpoint_and_measure(_estimate_log_likelihoods(posteriors)), odds
        )

    # Compare probabilities to nine decimal places, and break ties by ascending class value.
    argmax_expr = (
        "array_min(zip_with(p, classes, (p, class) -> (-rint(p * 1e9), class, p)))"
    )
    return (
        class_shards.join_to(
            posteriors.filter("block = 0"), ["task_name", "shelf"], salt_by="item_id"
        )
        .groupBy(*ITEM_TASK_KEY, "n_votes")
        .agg(F.expr(f"min({argmax_expr}) AS best"))
        .selectExpr(
            *ITEM_TASK_KEY,
            "best.class AS label_value",
            "best.p AS confidence",
            "n_votes",
        )
    )


def _shard_classes(votes: DataFrame, classes_per_shelf: int) -> DataFrame:
    labels = votes.select("task_name", "said").distinct()
    n_shards = F.expr(f"ceil(count(*) / {classes_per_shelf}) AS n_shelves")
    return (
        checkpoint_and_measure(labels.groupBy("task_name").agg(n_shards))
        .join_to(labels, "task_name", salt_by="said")
        .groupBy("task_name", hash_bucket("said", F.col("n_shelves")).alias("shelf"))
        .agg(F.sort_array(F.collect_list("said")).alias("classes"))
    )


@dataclass(frozen=True)
class _VoteBlocks:
    """Votes split into blocks to limit skew: one per ordinary item, several per hot item."""

    ordinary: DataFrame
    crowded: DataFrame | None
    statements: DataFrame

    @classmethod
    def of(cls, votes: DataFrame, votes_per_block: int) -> _VoteBlocks:
        # Model the class prior as an extra annotator that gives every item the same label.
        prior_votes = votes.selectExpr(
            *ITEM_TASK_KEY, "'prior' AS voter", "'' AS said"
        ).distinct()
        hot_items = find_hot_items(votes, votes_per_block)
        block = F.when(
            F.col("voter") != "prior", hash_bucket("voter", F.col("n_blocks"))
        )
        with_block_counts = hot_items.join_to(
            votes.unionByName(prior_votes), ITEM_TASK_KEY, "left", salt_by="voter"
        )
        block_votes = checkpoint(
            with_block_counts.withColumn("block", F.zeroifnull(block))
        )
        # With adaptive execution disabled, the checkpoint preserves its partitioning, so later
        # iterations do not need to reshuffle the votes by item.
        with setting(votes.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
            single_block_votes = block_votes.filter("n_blocks IS NULL")
            ordinary = checkpoint(
                single_block_votes.repartition(
                    get_shuffle_partitions(votes), *ITEM_TASK_KEY
                )
            )
        return cls(
            ordinary,
            block_votes.filter("n_blocks IS NOT NULL") if hot_items.rows else None,
            block_votes.select(*_CONFUSION_KEY).distinct(),
        )

    def weigh(self, evidence: MeasuredFrame, odds: Column) -> DataFrame:
        """Return each block's ``ballots`` with its item's ``n_votes`` and ``p`` per class shard.

        ``odds`` converts the item's summed ``evidence`` column, whose maximum is ``strongest``,
        into unnormalised probabilities.
        """
        blocks = _sum_block_evidence(self.ordinary, evidence)
        if self.crowded is not None:
            blocks = blocks.unionByName(
                _merge_hot_item_blocks(_sum_block_evidence(self.crowded, evidence))
            )
        block_window = Window.partitionBy(*ITEM_TASK_KEY, "block")
        return (
            blocks.withColumn(
                "strongest", F.max(F.array_max("evidence")).over(block_window)
            )
            .withColumn("odds", odds)
            .select(
                "*",
                F.sum(F.expr("aggregate(odds, 0D, (a, b) -> a + b)"))
                .over(block_window)
                .alias("total"),
                F.sum(F.size("odds")).over(block_window).alias("n_classes"),
            )
            .withColumn("p", F.expr("transform(odds, x -> x / total)"))
        )


def _sum_block_evidence(block_votes: DataFrame, evidence: MeasuredFrame) -> DataFrame:
    sum_expr = """aggregate(slice(parts, 2, size(parts)), parts[0],
                         (total, part) -> zip_with(total, part, (a, b) -> a + b)) AS evidence"""
    return (
        evidence.join_to(block_votes, _CONFUSION_KEY, salt_by="item_id")
        .groupBy(*ITEM_TASK_KEY, "block", "shelf")
        .agg(
            F.expr("collect_list(struct(voter, said)) AS ballots"),
            F.expr("count_if(voter != 'prior') AS n_votes"),
            F.expr("collect_list(evidence) AS parts"),
        )
        .selectExpr(*ITEM_TASK_KEY, "block", "shelf", "ballots", "n_votes", sum_expr)
    )


def _merge_hot_item_blocks(blocks: DataFrame) -> DataFrame:
    """Replace each block's vote count and evidence with the totals for its hot item."""
    item_totals = (
        blocks.selectExpr(
            *ITEM_TASK_KEY, "shelf", "n_votes", "posexplode(evidence) AS (truth, part)"
        )
        .groupBy(*ITEM_TASK_KEY, "shelf", "truth")
        .agg(F.sum("n_votes").alias("n_votes"), F.sum("part").alias("total"))
        .groupBy(*ITEM_TASK_KEY, "shelf", "n_votes")
        .agg(_collect_by_class("total"))
    )
    block_votes = blocks.drop("n_votes", "evidence")
    return checkpoint_and_measure(item_totals).join_to(
        block_votes, [*ITEM_TASK_KEY, "shelf"], salt_by="block"
    )


def _estimate_log_likelihoods(posteriors: DataFrame) -> DataFrame:
    """Estimate log P(observed label | true class) for each task and annotator (the M-step)."""
    smoothed_rate = f"({SMOOTHING} + mass) / ({SMOOTHING} * n_classes + total)"
    true_class_window = Window.partitionBy("task_name", "voter", "shelf", "truth")
    return (
        posteriors.selectExpr("task_name", "shelf", "n_classes", "p", "inline(ballots)")
        # A non-outer explode would make Catalyst evaluate ``p`` twice, once to check it is non-empty.
        .selectExpr(
            *_CONFUSION_KEY,
            "shelf",
            "n_classes",
            "posexplode_outer(p) AS (truth, share)",
        )
        .groupBy(*_CONFUSION_KEY, "shelf", "n_classes", "truth")
        .agg(F.sum("share").alias("mass"))
        .repartition("task_name", "voter", "shelf")
        .withColumn("total", F.sum("mass").over(true_class_window))
        .groupBy(*_CONFUSION_KEY, "shelf")
        .agg(
            _collect_by_class(
                f"coalesce(ln(IF(voter = 'prior', mass, {smoothed_rate})), double('-inf'))"
            )
        )
    )


def _collect_by_class(value_expr: str) -> Column:
    return F.expr(
        f"sort_array(collect_list(struct(truth, {value_expr} AS value))).value AS evidence"
    )
