import random
from collections import defaultdict

import numpy as np
import pytest

from postlake.jobs import labels, labels_sql
from postlake.operators.agreement import cohen_kappa
from postlake.operators.consensus import VOTE_KEY, get_latest_votes
from postlake.operators.skill import dawid_skene
from postlake.session import setting
from tests.event_log import logged
from tests.support import (
    assert_same_rows,
    frame,
    make_label_event,
    label_events,
    rows,
    run_sql,
)

COMPARED_COLUMNS = ("item_id", "task_name", "label_value", "annotator_id")


def dawid_skene_reference(votes, iterations):
    votes_by_task = defaultdict(list)
    for item_type, item_id, task, annotator, value, *_ in votes:
        votes_by_task[task].append(((item_type, item_id), annotator, value))
    for task, task_votes in votes_by_task.items():
        items, classes = sorted({vote[0] for vote in task_votes}), sorted(
            {vote[2] for vote in task_votes}
        )
        annotators = list({vote[1] for vote in task_votes})
        indexed_votes = [
            (items.index(i), annotators.index(a), classes.index(v))
            for i, a, v in task_votes
        ]
        item_idx, annotator_idx, label_idx = np.array(indexed_votes).T
        posterior = np.zeros((len(items), len(classes)))
        np.add.at(posterior, (item_idx, label_idx), 1 / np.bincount(item_idx)[item_idx])
        for _ in range(iterations):
            confusion = np.full((len(annotators), len(classes), len(classes)), 0.1)
            np.add.at(confusion, (annotator_idx, label_idx), posterior[item_idx])
            log_posterior = np.tile(np.log(posterior.mean(axis=0)), (len(items), 1))
            np.add.at(
                log_posterior,
                item_idx,
                np.log(confusion / confusion.sum(1, keepdims=True))[
                    annotator_idx, label_idx
                ],
            )
            posterior = np.exp(log_posterior - log_posterior.max(axis=1, keepdims=True))
            posterior /= posterior.sum(axis=1, keepdims=True)
        for item_key, class_probs, n_votes in zip(
            items, posterior, np.bincount(item_idx)
        ):
            best_idx = class_probs.round(9).argmax()
            yield *item_key, task, classes[best_idx], float(
                class_probs[best_idx]
            ), n_votes


@pytest.fixture(scope="module")
def crowd_votes(spark):
    """Build skewed votes: every annotator labels one hot item, and other items get only a few."""
    rng = random.Random(0)
    annotators = [None, "prior", "unnamed", *(f"crowd_{n}" for n in range(37))]
    assignments = [
        ("test", annotators),
        *((f"p{n}", rng.sample(annotators[:8], 2)) for n in range(40)),
    ]
    events = [
        make_label_event(item_id, annotator, rng.choice("aab?"))
        for item_id, assignees in assignments
        for annotator in assignees
    ]
    events.append(make_label_event("p1", None, "", task_name="lone"))
    return get_latest_votes(label_events(spark, *events))


def test_splitting_hot_item_into_blocks_preserves_kappa(crowd_votes, either_join):
    blockwise_kappas = rows(cohen_kappa(crowd_votes, votes_per_block=5))
    assert len(blockwise_kappas) == 39 * 38 // 2
    assert_same_rows(blockwise_kappas, rows(cohen_kappa(crowd_votes)))


def test_dawid_skene_matches_reference_on_skewed_votes(crowd_votes, either_join):
    expected = dawid_skene_reference(
        rows(crowd_votes, *VOTE_KEY, "label_value"), iterations=2
    )
    consensus_df = dawid_skene(
        crowd_votes, iterations=2, votes_per_block=5, classes_per_shelf=1
    )
    assert_same_rows(rows(consensus_df), expected)


def test_extra_dawid_skene_iterations_do_not_reshuffle_votes(
    spark, crowd_votes, tmp_path
):
    def count_item_shuffles(iterations):
        with logged(spark, tmp_path / str(iterations)) as metrics:
            rows(dawid_skene(crowd_votes, iterations))
        return sum(
            "hashpartitioning(item_type" in node["simpleString"]
            for node in metrics.nodes()
        )

    with setting(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert count_item_shuffles(3) == count_item_shuffles(1) > 0


def test_skill_weighted_consensus_matches_reference(spark, mixed_dir):
    expected = dawid_skene_reference(
        run_sql(labels_sql.CURRENT_LABELS, mixed_dir)[1], iterations=10
    )
    assert_same_rows(rows(labels.skill_weighted_consensus(spark, mixed_dir)), expected)


def test_label_preview_returns_twenty_complete_events(spark, mixed_dir):
    preview = rows(labels.label_preview(spark, mixed_dir))
    assert len(preview) == 20
    assert set(preview) <= set(run_sql("FROM label_history", mixed_dir)[1])
