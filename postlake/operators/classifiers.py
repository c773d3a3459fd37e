"""Train one classifier per task on consensus labels and predict labels for unlabelled posts.

Both model types are fitted from sufficient statistics, so all tasks train in a single aggregation,
however many the log contains. A task's model is a ``(task_name, classes)`` row, and training
examples are ``(post_id, task_name, label_value)`` rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.functions import vectors
from postlake.operators.lexicon import postings
from postlake.scaling import (
    MeasuredFrame,
    hash_bucket,
    checkpoint,
    checkpoint_and_measure,
)

SHRINKAGE = 0.1
CLASSES_PER_BLOCK = 32

_LINEAR_MODELS_SCHEMA = "task_name string, classes array<struct<label_value:string,weights:array<double>,bias:double>>"
# Fixed-point scale: log weights are summed as integers so summation order cannot change a prediction.
_BILLION = 1_000_000_000


def fit_discriminants(post_vectors: DataFrame, examples: DataFrame) -> DataFrame:
    """Fit a linear discriminant per task from each class's count, sum and second moments."""
    training_data = checkpoint_and_measure(
        examples.join(post_vectors, "post_id"), width="max(size(embedding))"
    )
    moments = (
        training_data.frame.selectExpr("*", "posexplode(embedding) AS (dimension, x)")
        .groupBy("task_name", "label_value", "dimension")
        .agg(
            F.count("*").alias("n"),
            F.sum("x").alias("total"),
            vectors.sum_vectors(
                "embedding", training_data.stats["width"] or 1, weight="x"
            ).alias("products"),
        )
    )

    def fit_task(task_moments: pd.DataFrame) -> pd.DataFrame:
        class_counts = task_moments.groupby("label_value")["n"].first()
        class_sums = task_moments.pivot(
            index="label_value", columns="dimension", values="total"
        ).to_numpy()
        gram_matrix = np.zeros((class_sums.shape[1], class_sums.shape[1]))
        np.add.at(
            gram_matrix,
            task_moments["dimension"].to_numpy(),
            np.stack(task_moments["products"]),
        )
        weights, biases = _solve_discriminant(
            class_counts.to_numpy(), class_sums, gram_matrix
        )
        classes = [
            {"label_value": label, "weights": class_weights, "bias": bias}
            for label, class_weights, bias in zip(class_counts.index, weights, biases)
        ]
        return pd.DataFrame(
            {"task_name": task_moments["task_name"][:1], "classes": [classes]}
        )

    return moments.groupBy("task_name").applyInPandas(fit_task, _LINEAR_MODELS_SCHEMA)


def predict_from_vectors(post_vectors: DataFrame, models: DataFrame) -> DataFrame:
    """Predict the most likely ``label_value`` and its ``confidence`` for every post and task."""
    logits_expr = """
        transform(classes, class -> aggregate(
            zip_with(class.weights, embedding, (w, x) -> w * x),
            class.bias, (total, wx) -> total + wx))"""
    return _select_top_class(
        _cross_join_tasks(post_vectors, checkpoint_and_measure(models)),
        F.expr(logits_expr),
    )


@dataclass(frozen=True)
class NaiveBayes:
    """Multinomial naive Bayes on lexeme counts, with add-one smoothing.

    ``weights`` holds, for each task and each lexeme seen in its examples, one log likelihood per
    class, in the order of the task's ``classes``.
    """

    models: DataFrame
    weights: DataFrame

    @classmethod
    def fit(cls, posts: DataFrame, examples: DataFrame) -> NaiveBayes:
        lexeme_counts = checkpoint(
            postings(posts.join(examples, "post_id"), "task_name", "label_value")
            .groupBy("task_name", "lexeme", "label_value")
            .agg(F.expr("sum(size(positions)) AS n"))
            .groupBy("task_name", "lexeme")
            .agg(
                F.expr("map_from_entries(collect_list(struct(label_value, n))) AS uses")
            )
        )
        class_counts = examples.groupBy("task_name", "label_value").agg(
            F.count("*").alias("n_posts")
        )
        word_totals = (
            lexeme_counts.selectExpr("task_name", "explode(uses) AS (label_value, n)")
            .groupBy("task_name", "label_value")
            .agg(F.sum("n").alias("n_words"))
        )
        vocab_sizes = lexeme_counts.groupBy("task_name").agg(
            F.count("*").alias("n_known")
        )
        class_expr = (
            "struct(label_value, ln(n_posts) AS bias, coalesce(n_words, 0) AS n_words)"
        )
        models = checkpoint_and_measure(
            class_counts.join(word_totals, ["task_name", "label_value"], "left")
            .groupBy("task_name")
            .agg(F.expr(f"sort_array(collect_list({class_expr})) AS classes"))
            .join(vocab_sizes, "task_name", "left")
        )
        likelihood_expr = (
            "(coalesce(uses[class.label_value], 0) + 1) / (class.n_words + n_known)"
        )
        weights = models.join_to(
            lexeme_counts, "task_name", salt_by="lexeme"
        ).selectExpr(
            "task_name",
            "lexeme",
            f"transform(classes, class -> bigint(ln({likelihood_expr}) * {_BILLION})) AS weights",
        )
        return cls(models.frame.drop("n_known"), weights)

    def predict(self, posts: DataFrame) -> DataFrame:
        """Predict the most likely ``label_value`` and its ``confidence`` for every post and task.

        Class scores are summed in blocks, which keeps the query plan small even for a free-text task.
        """
        tasks = checkpoint_and_measure(
            self.models, most_classes="coalesce(max(size(classes)), 1)"
        )
        block_size = min(tasks.stats["most_classes"], CLASSES_PER_BLOCK)
        weight_blocks = self.weights.selectExpr(
            "*", f"explode(sequence(1, size(weights), {block_size})) AS block"
        ).withColumn("weights", F.expr(f"slice(weights, block, {block_size})"))
        term_frequencies = postings(posts).withColumn("n", F.size("positions"))
        log_likelihoods = (
            checkpoint_and_measure(weight_blocks)
            .join_to(term_frequencies, "lexeme", salt_by="post_id")
            .groupBy("post_id", "task_name", "block")
            .agg(vectors.sum_vectors("weights", block_size, weight="n").alias("sums"))
            .groupBy("post_id", "task_name")
            .agg(
                F.expr(
                    "flatten(sort_array(collect_list(struct(block, sums))).sums) AS evidence"
                )
            )
        )
        logits_expr = f"""
            transform(classes, (class, n) -> class.bias + coalesce(evidence[n], 0) / {_BILLION})"""
        post_tasks = _cross_join_tasks(
            posts.select("post_id"), tasks.select("task_name")
        )
        scored = post_tasks.join(log_likelihoods, ["post_id", "task_name"], "left")
        return _select_top_class(
            tasks.join_to(scored, "task_name", salt_by="post_id"), F.expr(logits_expr)
        )


def _solve_discriminant(
    class_counts: np.ndarray, class_sums: np.ndarray, gram_matrix: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute weights and biases for Gaussian classes with a shared covariance matrix.

    The covariance is shrunk towards a scaled identity matrix, more strongly with fewer examples.
    """
    n_samples = class_counts.sum()
    n_features = len(gram_matrix)
    means = class_sums / class_counts[:, None]
    covariance = (gram_matrix - means.T @ class_sums) / n_samples
    shrinkage = max(SHRINKAGE, n_features / (n_features + n_samples))
    scaled_identity = np.eye(n_features) * max(np.trace(covariance) / n_features, 1e-4)
    weights = np.linalg.solve(
        (1 - shrinkage) * covariance + shrinkage * scaled_identity, means.T
    ).T
    return weights, np.log(class_counts / n_samples) - (weights * means).sum(axis=1) / 2


def _cross_join_tasks(posts: DataFrame, tasks: MeasuredFrame) -> DataFrame:
    """Return one row per post and task, which is the grain of the predictions."""
    n_buckets = max(tasks.rows, 1)
    bucketed_tasks = tasks.with_column("_slot", hash_bucket("task_name", n_buckets))
    replicated_posts = posts.withColumn(
        "_slot", F.expr(f"explode(sequence(0, {n_buckets - 1}))")
    )
    return bucketed_tasks.join_to(replicated_posts, "_slot", salt_by="post_id").drop(
        "_slot"
    )


def _select_top_class(post_tasks: DataFrame, logits: Column) -> DataFrame:
    return (
        post_tasks.withColumn("logits", logits)
        .withColumn("best", F.array_max("logits"))
        .selectExpr(
            "post_id",
            "task_name",
            "classes[int(array_position(logits, best)) - 1].label_value AS label_value",
            "1 / aggregate(logits, 0D, (odds, logit) -> odds + exp(logit - best)) AS confidence",
        )
    )
