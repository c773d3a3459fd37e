"""Reports on search matches, zero-result queries and ranking quality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlake.functions.cells import month_start
from postlake.functions.scores import fraction_of_group
from postlake.operators.lexicon import analyse_posts, analyse_queries
from postlake.operators.matching import (
    Corpus,
    match_posts,
    compute_document_frequencies,
    with_cover_density,
)
from postlake.operators.ranking import CANDIDATES_PER_RESULT, DEFAULT_TOP_K, fuse_scores
from postlake.scaling import (
    MeasuredFrame,
    checkpoint,
    null_safe_join,
    checkpoint_and_measure,
    top_k_per_group,
)

WEIGHT_PERCENTS = tuple(range(0, 101, 10))


def compute_search_funnel(
    corpus: Corpus, queries: MeasuredFrame, top_k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Count the posts remaining at each search stage per query, and report the first empty stage."""
    analysed_posts = checkpoint(
        analyse_posts(corpus.posts).select("post_id", "lexical")
    )
    match_counts = (
        corpus.flag_embedded(match_posts(analysed_posts, queries))
        .groupBy("query_id")
        .agg(
            F.count("*").alias("n_matches"), F.count_if("embedded").alias("n_embedded")
        )
    )
    min_doc_frequencies = (
        compute_document_frequencies(analysed_posts, queries)
        .groupBy("query_id")
        .agg(F.min("n_posts").alias("rarest"))
    )
    return (
        queries.frame.join(match_counts, "query_id", "left")
        .join(min_doc_frequencies, "query_id", "left")
        .fillna(0)
        .selectExpr(
            "query_id",
            "size(terms) AS n_terms",
            "n_matches",
            "n_embedded",
            f"int(least(n_embedded, {CANDIDATES_PER_RESULT * top_k})) AS n_candidates",
            f"int(least(n_embedded, {top_k})) AS n_results",
            """CASE WHEN size(terms) = 0 THEN 'no_terms'
                    WHEN rarest = 0 THEN 'unknown_term'
                    WHEN n_matches = 0 THEN 'no_match'
                    WHEN n_embedded = 0 THEN 'not_embedded'
                    ELSE 'found' END AS outcome""",
        )
    )


def count_hits_by_month(posts: DataFrame, queries: MeasuredFrame) -> DataFrame:
    """Count each query's matches by subreddit and month, with their share of that group's posts."""
    group_cols = ("subreddit", "month_start")
    posts_with_month = posts.withColumn("month_start", month_start("created_utc"))
    hits = (
        with_cover_density(match_posts(posts_with_month, queries, *group_cols))
        .groupBy("query_id", *group_cols)
        .agg(F.count("*").alias("n_matches"), F.max("bm25").alias("best_bm25"))
    )
    totals = posts_with_month.groupBy(*group_cols).agg(F.count("*").alias("n_posts"))
    return null_safe_join(hits, totals, group_cols).selectExpr(
        "query_id",
        *group_cols,
        "n_matches",
        "n_posts",
        "n_matches / n_posts AS match_share",
        "best_bm25",
    )


def find_zero_result_searches(corpus: Corpus, requests: DataFrame) -> DataFrame:
    """Return the requested term sets that match no embedded post."""
    request_counts = (
        requests.select("request_id", "query_text", "requested_at")
        .distinct()
        .groupBy("query_text")
        .agg(F.count("*").alias("n"), F.max("requested_at").alias("last"))
    )
    term_sets = checkpoint_and_measure(
        analyse_queries(request_counts)
        .groupBy("terms")
        .agg(F.sum("n").alias("n_requests"), F.max("last").alias("last_requested"))
    )
    match_counts = (
        corpus.flag_embedded(corpus.matches(term_sets.select("terms")))
        .groupBy("terms")
        .agg(F.count("*").alias("n_matches"), F.bool_or("embedded").alias("answered"))
    )
    return (
        term_sets.frame.join(match_counts, "terms", "left")
        .filter("answered IS NOT TRUE")
        .selectExpr(
            "array_join(terms, ' ') AS terms",
            "n_requests",
            "last_requested",
            "coalesce(n_matches, 0) AS n_unembedded",
        )
    )


def compute_label_breakdown(
    matches: DataFrame, consensus_labels: DataFrame
) -> DataFrame:
    """Return the distribution of consensus labels over all matching posts, per query and task."""
    pairs = checkpoint(matches.select("query_id", "post_id"))
    totals = pairs.groupBy("query_id").agg(F.count("*").alias("n_matches"))
    return (
        pairs.join(consensus_labels, "post_id")
        .groupBy("query_id", "task_name", "label_value")
        .agg(F.count("*").alias("n_posts"))
        .withColumn(
            "share",
            fraction_of_group("n_posts", Window.partitionBy("query_id", "task_name")),
        )
        .join(totals, "query_id")
    )


def gains(grades: DataFrame, *group_cols: Column) -> DataFrame:
    """Return the mean valid grade per query and post, optionally also grouped by ``group_cols``."""
    valid_grades = grades.filter("grade BETWEEN 0 AND 3").distinct()
    return valid_grades.groupBy(*group_cols, "query_id", "post_id").agg(
        F.avg("grade").alias("gain")
    )


def explode_weights(percents: Sequence[int] = WEIGHT_PERCENTS) -> Column:
    return F.explode(F.lit(list(percents))).alias("weight_percent")


def rank_results_by_weight(
    scores: DataFrame, top_k: int, percents: Sequence[int]
) -> DataFrame:
    """Return the ``top_k`` results per query for each fusion weight.

    Candidates do not depend on the weight, so a single retrieval is reused for all weights.
    """
    scores_by_weight = scores.select("*", explode_weights(percents))
    ranked = fuse_scores(
        scores_by_weight, F.col("weight_percent") / 100, ["query_id", "weight_percent"]
    )
    return ranked.filter(f"rank <= {top_k}")


def build_grading_pool(
    scores: DataFrame,
    judgements: DataFrame,
    top_k: int = DEFAULT_TOP_K,
    percents: Sequence[int] = WEIGHT_PERCENTS,
) -> DataFrame:
    """Return the ungraded posts that rank in a query's ``top_k`` for at least one weight.

    These posts count as irrelevant until they are graded. ``influence`` is the DCG increase per
    grade point, averaged over the weights.
    """
    return (
        rank_results_by_weight(scores, top_k, percents)
        .groupBy("query_id", "post_id")
        .agg(
            F.min("rank").alias("best_rank"),
            F.expr("int(count(*)) AS n_weights"),
            F.expr(f"sum(1 / log2(rank + 1)) / {len(percents)} AS influence"),
        )
        .join(judgements, ["query_id", "post_id"], "left_anti")
    )


def evaluate_quality_by_weight(
    scores: DataFrame,
    judgements: DataFrame,
    top_k: int = DEFAULT_TOP_K,
    percents: Sequence[int] = WEIGHT_PERCENTS,
) -> DataFrame:
    """Compute DCG and nDCG at ``top_k`` for each weight and each query that has a relevant post.

    Extra columns in ``judgements``, from :func:`gains`, are used as additional grouping keys.
    """
    group_cols = judgements.drop("post_id", "gain").columns
    dcg_expr = "sum(gain / log2(rank + 1))"
    ideal_dcg = (
        top_k_per_group(judgements, group_cols, "gain", "post_id", top_k)
        .groupBy(*group_cols)
        .agg(F.expr(f"{dcg_expr} AS ideal"))
        .filter("ideal > 0")
        .select("*", explode_weights(percents))
    )
    results = rank_results_by_weight(scores, top_k, percents)
    return (
        ideal_dcg.join(results, ["query_id", "weight_percent"], "left")
        .join(judgements, [*group_cols, "post_id"], "left")
        .groupBy(*group_cols, "weight_percent")
        .agg(
            F.expr("int(count(rank)) AS n_results"),
            F.expr("int(count(gain)) AS n_graded"),
            F.expr(f"coalesce({dcg_expr}, 0) AS dcg"),
            F.expr(f"coalesce({dcg_expr}, 0) / max(ideal) AS ndcg"),
        )
    )
