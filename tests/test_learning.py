"""Evaluate trained models against simple baselines on held-out labels and grades."""

import math
from collections import defaultdict

import numpy as np
import pytest
from postlake.jobs import hybrid
from postlake.jobs.corpus_sql import POSTINGS
from postlake.jobs.hybrid_sql import MEAN_GRADES
from postlake.jobs.learning_sql import TRAINING_AND_HELD_OUT_LABELS
from postlake.operators import classifiers, reranker
from tests.support import assert_same_rows, frame, rows, run_sql

TEXTS_SCHEMA = "post_id string, title_clean string, text_clean string"
EXAMPLES_SCHEMA = "post_id string, task_name string, label_value string"


@pytest.fixture(scope="module")
def labels(mixed_dir):
    """Return consensus labels, indexed as ``labels[is_training][task][post_id]``."""
    splits = {True: defaultdict(dict), False: defaultdict(dict)}
    for is_training, task, post_id, value in run_sql(
        TRAINING_AND_HELD_OUT_LABELS, mixed_dir
    )[1]:
        splits[is_training][task][post_id] = value
    return splits


def test_classifiers_handle_single_example_without_terms(spark, either_join):
    example_df = frame(spark, [("a", "topic", "x")], EXAMPLES_SCHEMA)
    expected = [("a", "topic", "x", 1.0), ("b", "topic", "x", 1.0)]
    texts_df = frame(spark, [("a", None, "the"), ("b", "soil", None)], TEXTS_SCHEMA)
    assert (
        rows(classifiers.NaiveBayes.fit(texts_df, example_df).predict(texts_df))
        == expected
    )
    schema = "post_id string, embedding array<double>"
    vectors_df = frame(spark, [("a", [1, 0]), ("b", [0, 1])], schema)
    models = classifiers.fit_discriminants(vectors_df, example_df)
    assert rows(classifiers.predict_from_vectors(vectors_df, models)) == expected


def test_naive_bayes_handles_classes_spanning_multiple_blocks(spark):
    n_classes = 2 * classifiers.CLASSES_PER_BLOCK + 1
    texts_df = frame(
        spark,
        [(f"p{n}", f"x{n} x{n} soil", None) for n in range(n_classes)],
        TEXTS_SCHEMA,
    )
    examples_df = frame(
        spark,
        [(f"p{n}", "notes", f"note {n}") for n in range(n_classes)],
        EXAMPLES_SCHEMA,
    )
    predictions_df = classifiers.NaiveBayes.fit(texts_df, examples_df).predict(texts_df)
    assert rows(predictions_df.drop("confidence")) == rows(examples_df)


def test_reranker_outperforms_hybrid_baseline_on_held_out_grades(
    spark, mixed_dir, warehouse
):
    grades = {row[:2]: row[2:] for row in run_sql(MEAN_GRADES, mixed_dir)[1]}
    results = rows(hybrid.learned_reranker(spark, mixed_dir, warehouse.location))
    training, held_out = [], []
    for query_id, post_id, hybrid_score, in_training, predicted, _ in results:
        training_grade, overall_grade = grades.get((query_id, post_id), (None, None))
        assert in_training == (training_grade is not None)
        assert 0 <= predicted <= 3
        if in_training:
            training.append((hybrid_score, training_grade))
        elif overall_grade is not None:
            held_out.append((hybrid_score, predicted, overall_grade))
    hybrid_score, predicted, target = np.array(held_out).T
    linear_baseline = np.polyval(np.polyfit(*np.array(training).T, deg=1), hybrid_score)
    assert min(len(training), len(held_out)) >= 150
    assert np.mean((predicted - target) ** 2) < np.mean((linear_baseline - target) ** 2)
    by_rank = sorted(results, key=lambda row: (row[0], row[5]))
    assert by_rank == sorted(results, key=lambda row: (row[0], -row[4], row[1]))
    assert (
        reranker.FEATURES.keys()
        < warehouse.models.snapshot().settings["reranker"].keys()
    )


@pytest.mark.parametrize("gains", [[2.0], [1.0, 3.0]])
def test_reranker_predicts_mean_for_identical_features(spark, gains):
    schema = (
        "query_id int, post_id string, gain double, hybrid double, cosine_norm double, "
    )
    schema += "cosine double, bm25 double, n_terms int, n_tokens int, score int"
    candidate_rows = [
        (0, f"p{gain}", gain, 1.0, 1.0, 0.0, 0.1, 1, 0, None) for gain in gains
    ]
    candidates_df = frame(spark, candidate_rows, schema)
    ranked_df = reranker.rerank(candidates_df, reranker.fit(candidates_df))
    assert_same_rows(rows(ranked_df, "predicted_grade"), [(2.0,)] * len(gains))
