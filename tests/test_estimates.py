"""Estimates must stay within their documented error bounds of the exact results."""

import random

from postlake.jobs import estimates
from postlake.jobs.estimates_sql import (
    EXACT_COMMUNITY_PROFILES,
    EXACT_MATCH_COUNTS,
    LEXEME_COUNTS_BY_MONTH,
)
from postlake.operators.matching import prepare_queries
from postlake.operators.sketches import SAMPLED_POSTS, MatchSummary
from postlake.schemas import INPUT_SCHEMAS
from tests.support import frame, rows, run_sql


def is_within_tolerance(estimate, exact_count, min_doc_freq):
    return 0 <= estimate <= min_doc_freq and abs(estimate - exact_count) <= max(
        3, 0.2 * exact_count, 0.02 * min_doc_freq
    )


def test_community_profile_within_error_bounds(spark, mixed_dir):
    exact = {
        row[:2]: row[2:] for row in run_sql(EXACT_COMMUNITY_PROFILES, mixed_dir)[1]
    }
    approx = {
        row[:2]: row[2:]
        for row in rows(estimates.approx_community_profile(spark, mixed_dir))
    }
    assert approx.keys() == exact.keys()
    for group, (n_posts, *distinct_counts, scores) in exact.items():
        assert approx[group][0] == n_posts
        for estimate, exact_count in zip(approx[group][1:3], distinct_counts):
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)
        for estimate, quantile in zip(approx[group][3:], (0.5, 0.99)):
            n = len(scores)
            allowed_scores = [
                s
                for rank, s in enumerate(scores, 1)
                if abs(rank - quantile * n) <= 0.01 * n + 1
            ]
            assert estimate in (allowed_scores or [None])


def test_frequent_lexemes_within_error_bounds(spark, mixed_dir):
    approx = {
        row[:2]: row[2:]
        for row in rows(estimates.approx_frequent_lexemes(spark, mixed_dir))
    }
    for month, lexeme, exact_count, total in run_sql(LEXEME_COUNTS_BY_MONTH, mixed_dir)[
        1
    ]:
        if approx_row := approx.pop((month, lexeme), None):
            assert approx_row[1] == total
            assert abs(approx_row[0] - exact_count) <= 0.001 * total <= exact_count
        else:
            assert exact_count < 0.002 * total
    assert not approx


def test_match_counts_within_error_bounds(spark, mixed_dir):
    _, exact = run_sql(EXACT_MATCH_COUNTS, mixed_dir)
    approx = rows(estimates.approx_match_counts(spark, mixed_dir))
    assert [row[:2] for row in approx] == [row[:2] for row in exact]
    assert all(
        is_within_tolerance(approx_row[2], exact_row[2], exact_row[1])
        for approx_row, exact_row in zip(approx, exact)
    )


def test_match_counts_for_terms_exceeding_sample_size(spark, either_join):
    rng = random.Random(0)
    word_probs = {"x1": 0.9, "x2": 0.5, "x3": 0.2, "x4": 0.004}
    documents = [
        {word for word in word_probs if rng.random() < word_probs[word]}
        for _ in range(20_000)
    ]
    posts = [(f"p{n}", " ".join(words), None) for n, words in enumerate(documents)]
    schema = "post_id string, title_clean string, text_clean string"
    summary = MatchSummary.of(frame(spark, posts, schema))
    query_texts = ["x1", "x1 x2", "x2 x1", "x1 x2 x3", "x2 x4", "x1 x9"]
    queries = prepare_queries(
        frame(spark, list(enumerate(query_texts)), INPUT_SCHEMAS["search_queries"])
    )
    approx = rows(summary.estimate(queries))
    for (_, min_doc_freq, estimate), terms in zip(
        approx, map(str.split, query_texts), strict=True
    ):
        assert min_doc_freq == min(
            sum(term in words for words in documents) for term in terms
        )
        assert is_within_tolerance(
            estimate, sum(words >= set(terms) for words in documents), min_doc_freq
        )
    assert approx[0][1] == approx[0][2]
    assert approx[1][2] == approx[2][2]
    assert summary.lexemes.filter(f"size(sample) > {1.2 * SAMPLED_POSTS}").isEmpty()
