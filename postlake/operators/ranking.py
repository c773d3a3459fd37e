"""Hybrid search: keyword candidates re-ranked by weighted keyword score and cosine similarity."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlake.functions.scores import round_for_ranking, min_max_scale
from postlake.functions.text import snippet
from postlake.functions.vectors import dot
from postlake.operators.encoders import Encoder
from postlake.operators.lexicon import analyse_queries
from postlake.operators.matching import Corpus
from postlake.scaling import (
    DEEPEST_SALTED_RANK,
    MeasuredFrame,
    checkpoint,
    get_window_group_limit,
    checkpoint_and_measure,
    rank_by_range_partition,
    top_k_per_group,
)
from postlake.schemas import RESULT_COLUMNS

DEFAULT_TOP_K = 20
DEFAULT_BM25_WEIGHT = 0.6
CANDIDATES_PER_RESULT = 5

_SCORE_COLUMNS = ("bm25", "cosine")
_SEARCH_KEY = ("query_text", "top_k", "bm25_weight")


@dataclass(frozen=True)
class Candidates:
    """Retrieved candidates: their ``scores`` (``bm25`` and ``cosine``) and their ``post_ids``."""

    scores: DataFrame
    post_ids: MeasuredFrame


def hybrid_search(
    corpus: Corpus,
    queries: DataFrame,
    encoder: Encoder,
    top_k: int = DEFAULT_TOP_K,
    bm25_weight: float = DEFAULT_BM25_WEIGHT,
) -> DataFrame:
    """Run a hybrid search for each ``(query_id, query_text)`` row. Queries are independent."""
    if top_k < 0:
        raise ValueError(f"top_k must not be negative, got {top_k}")
    if not 0 <= bm25_weight <= 1:
        raise ValueError(f"bm25_weight must be a number from 0 to 1, got {bm25_weight}")
    candidates = retrieve_candidates(corpus, queries, encoder, top_k)
    top_results = checkpoint_and_measure(
        fuse_scores(candidates.scores, bm25_weight, top_k=top_k).filter(
            f"rank <= {top_k}"
        )
    )
    return with_post_text(top_results, corpus.posts_among).select(
        "query_id", *RESULT_COLUMNS
    )


def keyword_search(
    corpus: Corpus, queries: MeasuredFrame, top_k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each query's top keyword matches and total ``n_matches``, with or without vectors."""
    scores = checkpoint(corpus.matches(queries).select("query_id", "post_id", "bm25"))
    match_counts = scores.groupBy("query_id").agg(F.count("*").alias("n_matches"))
    top_matches = top_k_per_group(scores, ["query_id"], "bm25", "post_id", top_k).join(
        match_counts, "query_id"
    )
    return with_post_text(
        checkpoint_and_measure(top_matches), corpus.posts_among
    ).select(
        "query_id",
        "rank",
        "post_id",
        "subreddit",
        "title",
        "snippet",
        "bm25",
        "n_matches",
    )


def get_lexical_candidates(
    corpus: Corpus, queries: MeasuredFrame, top_k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each query's top keyword matches, excluding posts without a vector before ranking."""
    return _select_top_matches(_match_embedded_posts(corpus, queries), top_k)


def _match_embedded_posts(corpus: Corpus, queries: MeasuredFrame) -> DataFrame:
    """Match posts that have a vector, looking up only matched IDs to avoid a full-table shuffle."""
    matches = corpus.matches(queries).drop("terms", "n_hits", "n_covers")
    post_vectors = corpus.vectors
    # If the store has no vectors yet, Spark can prune the empty join; a checkpoint would block that.
    if not corpus.stored or corpus.stored.has("vectors"):
        matches = checkpoint(matches)
        post_vectors = corpus.vectors_among(
            checkpoint_and_measure(matches.select("post_id").distinct())
        )
    return matches.join(post_vectors, "post_id", "left_semi")


def _select_top_matches(matches: DataFrame, top_k: int) -> DataFrame:
    limit = CANDIDATES_PER_RESULT * top_k
    return top_k_per_group(
        matches, ["query_id"], "bm25", "post_id", limit, "candidate_rank"
    )


def retrieve_candidates(
    corpus: Corpus,
    queries: DataFrame,
    encoder: Encoder,
    top_k: int | Column = DEFAULT_TOP_K,
) -> Candidates:
    """Retrieve and score the candidates for each query. ``top_k`` may vary per query.

    Vectors are fetched only for the candidates, keeping them out of the matching shuffles.
    Queries whose candidate limit exceeds the window group limit cannot be truncated before the
    ranking shuffle, so they are ranked separately. Queries with the same terms are deduplicated
    before matching, even if their text differs.
    """
    queries_with_k = queries.withColumn("_top_k", F.lit(top_k).cast("bigint"))
    encoded_queries = encoder.encode(
        queries_with_k, F.col("query_text"), "query_id", "query_text", "_top_k"
    )
    exceeds_group_limit = (
        f"{CANDIDATES_PER_RESULT} * _top_k > {get_window_group_limit(queries)}"
    )
    prepared_queries = checkpoint_and_measure(
        analyse_queries(encoded_queries).selectExpr(
            "query_id", "_top_k", "terms", "embedding AS _query"
        ),
        usual=f"coalesce(max(IF({exceeds_group_limit}, 0, _top_k)), 0)",
        deep=f"max(IF({exceeds_group_limit}, _top_k, NULL))",
    )
    within_candidate_limit = f"candidate_rank <= {CANDIDATES_PER_RESULT} * _top_k"

    def select_candidates(matches: DataFrame) -> DataFrame:
        top_matches = _select_top_matches(
            matches.filter(f"NOT {exceeds_group_limit}"),
            prepared_queries.stats["usual"],
        )
        if prepared_queries.stats["deep"]:
            top_matches = top_matches.unionByName(
                _select_top_matches(
                    matches.filter(exceeds_group_limit), prepared_queries.stats["deep"]
                )
            )
        return top_matches.filter(within_candidate_limit)

    keyed_queries = prepared_queries.with_column(
        "_terms", F.array_join("terms", " "), like="terms"
    )
    term_sets = keyed_queries.frame.groupBy(F.col("_terms").alias("query_id"), "terms")
    unique_queries = checkpoint_and_measure(
        term_sets.agg(F.max("_top_k").alias("_top_k"))
    )
    term_set_matches = select_candidates(
        _match_embedded_posts(corpus, unique_queries)
    ).selectExpr("query_id AS _terms", "post_id", "bm25", "candidate_rank")
    query_matches = keyed_queries.select("_terms", "query_id", "_top_k").join_to(
        checkpoint(term_set_matches), "_terms", salt_by="post_id"
    )
    candidates = checkpoint_and_measure(
        select_candidates(query_matches.filter(within_candidate_limit)).drop(
            "_terms", "_top_k"
        )
    )
    candidate_vectors = corpus.vectors_among(candidates).select("post_id", "embedding")
    scores = (
        prepared_queries.select("query_id", "_query")
        .join_to(candidates.join_to(candidate_vectors, "post_id"), "query_id")
        .withColumn("cosine", dot("embedding", "_query"))
        .select("query_id", "post_id", "candidate_rank", "bm25", "cosine")
    )
    return Candidates(scores, candidates.select("post_id"))


def fuse_scores(
    scores: DataFrame,
    bm25_weight: float | Column = DEFAULT_BM25_WEIGHT,
    group_cols: Sequence[str] = ("query_id",),
    top_k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Min-max scale both scores within each group, combine them into ``hybrid``, and rank.

    ``top_k`` is the maximum across groups and determines whether each group fits in a single task.
    """

    def add_hybrid_score(
        df: DataFrame, resolve_agg: Callable[[str], Column]
    ) -> DataFrame:
        scaled_scores = {
            f"{score}_norm": min_max_scale(
                score, resolve_agg(f"min({score})"), resolve_agg(f"max({score})")
            )
            for score in _SCORE_COLUMNS
        }
        hybrid = bm25_weight * F.col("bm25_norm") + (1 - bm25_weight) * F.col(
            "cosine_norm"
        )
        return df.withColumns(scaled_scores).select(
            *scores.columns, *scaled_scores, hybrid.alias("hybrid")
        )

    if CANDIDATES_PER_RESULT * top_k > DEEPEST_SALTED_RANK:
        score_bounds = scores.groupBy(*group_cols).agg(
            *(agg_fn(score) for score in _SCORE_COLUMNS for agg_fn in (F.min, F.max))
        )
        fused = add_hybrid_score(
            checkpoint_and_measure(score_bounds).join_to(
                scores, group_cols, salt_by="post_id"
            ),
            F.col,
        )
        return rank_by_range_partition(
            fused, group_cols, round_for_ranking("hybrid"), "post_id"
        )
    group_window = Window.partitionBy(*group_cols)
    fused = add_hybrid_score(
        scores, lambda agg_expr: F.expr(agg_expr).over(group_window)
    )
    rank_window = group_window.orderBy(round_for_ranking("hybrid").desc(), "post_id")
    return fused.withColumn("rank", F.row_number().over(rank_window))


def with_post_text(
    results: MeasuredFrame, lookup_posts: Callable[[MeasuredFrame], DataFrame]
) -> DataFrame:
    """Add ``subreddit``, ``title`` and ``snippet``, looking up only the posts in ``results``."""
    post_details = lookup_posts(results).select(
        "post_id",
        "subreddit",
        F.col("title_clean").alias("title"),
        snippet().alias("snippet"),
    )
    return results.join_to(post_details, "post_id")


def validate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests, fill in defaults and add a ``refusal`` reason if out of range."""
    return (
        requests.distinct()
        .withColumns(
            {
                "top_k": F.coalesce("top_k", F.lit(DEFAULT_TOP_K)),
                "bm25_weight": F.coalesce("bm25_weight", F.lit(DEFAULT_BM25_WEIGHT)),
            }
        )
        .withColumn(
            "refusal",
            F.when(F.col("top_k") < 0, "top_k is negative").when(
                ~F.col("bm25_weight").between(0, 1),
                "bm25_weight is not a number from 0 to 1",
            ),
        )
    )


def answer_requests(
    corpus: Corpus, validated_requests: DataFrame, encoder: Encoder
) -> DataFrame:
    """Run a hybrid search for each accepted request, using its own ``top_k`` and ``bm25_weight``.

    Request logs contain repeated queries, so each distinct text is matched once at its largest
    requested ``top_k``, and each combination of text and settings is ranked once.
    """
    accepted = validated_requests.filter(
        "refusal IS NULL AND top_k > 0 AND query_text IS NOT NULL"
    )
    searches = checkpoint_and_measure(
        accepted.select(*_SEARCH_KEY).distinct(), deepest="coalesce(max(top_k), 0)"
    )
    unique_queries = searches.frame.groupBy("query_text").agg(
        F.max("top_k").alias("top_k")
    )
    candidates = retrieve_candidates(
        corpus,
        unique_queries.withColumn("query_id", F.col("query_text")),
        encoder,
        F.col("top_k"),
    )
    scores = searches.join_to(
        candidates.scores.withColumnRenamed("query_id", "query_text"),
        "query_text",
        salt_by="post_id",
    ).filter(f"candidate_rank <= {CANDIDATES_PER_RESULT}L * top_k")
    fused = fuse_scores(
        scores, F.col("bm25_weight"), _SEARCH_KEY, searches.stats["deepest"]
    )
    top_results = checkpoint_and_measure(fused.filter("rank <= top_k"))
    search_results = checkpoint_and_measure(
        with_post_text(top_results, corpus.posts_among).select(
            *_SEARCH_KEY, *RESULT_COLUMNS
        )
    )
    request_results = search_results.join_to(
        accepted, _SEARCH_KEY, salt_by="request_id"
    )
    return request_results.select("request_id", *RESULT_COLUMNS)
