"""Keyword search jobs for the saved queries, plus match and zero-result reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlake.functions.scores import round_for_ranking
from postlake.jobs.inputs import Inputs
from postlake.operators import ranking, search_reports
from postlake.operators.lexicon import analyse_queries
from postlake.operators.matching import Corpus, score_okapi_matches
from postlake.operators.ranking import DEFAULT_TOP_K
from postlake.plans.search import open_corpus
from postlake.plans.warehouse import Warehouse
from postlake.scaling import top_k_per_group
from postlake.sources.tables import read_table


def query_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved query's lexemes, all of which a post must contain to match."""
    analysed = analyse_queries(read_table(spark, data_dir, "search_queries"))
    return analysed.selectExpr("query_id", "terms", "size(terms) AS n_terms")


def keyword_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts that contain all of a saved query's terms, scored by cover density."""
    inputs = Inputs(spark, data_dir)
    matches = Corpus(inputs.silver()).matches(inputs.query_terms())
    return matches.select("query_id", "post_id", "n_hits", "n_covers", "bm25")


def keyword_search(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    top_k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return the top-k keyword matches for each saved query. Embeddings are not required.

    Results come from the warehouse index, which is built only if the warehouse serves no posts yet.
    """
    inputs = Inputs(spark, data_dir)
    target = Warehouse(spark, warehouse)
    if not target.is_serving():
        inputs.served(target.location)
    return ranking.keyword_search(open_corpus(target), inputs.query_terms(), top_k)


def okapi_bm25_search(
    spark: SparkSession, data_dir: str, top_k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each saved query's top-k matches by Okapi BM25, which uses IDF and document length."""
    inputs = Inputs(spark, data_dir)
    scores = score_okapi_matches(inputs.silver(), inputs.query_terms())
    ranked = top_k_per_group(
        scores, ["query_id"], round_for_ranking("okapi"), "post_id", top_k
    )
    return ranked.select("query_id", "rank", "post_id", "okapi")


def lexical_candidates(
    spark: SparkSession, data_dir: str, top_k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the candidates for hybrid reranking: the top keyword matches among embedded posts."""
    inputs = Inputs(spark, data_dir)
    candidates = ranking.get_lexical_candidates(
        inputs.corpus(), inputs.query_terms(), top_k
    )
    return candidates.select("query_id", "post_id", "candidate_rank", "bm25")


def search_funnel(
    spark: SparkSession, data_dir: str, top_k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Count posts at each search stage per saved query, with the reason for any empty result."""
    inputs = Inputs(spark, data_dir)
    return search_reports.compute_search_funnel(
        inputs.corpus(), inputs.query_terms(), top_k
    )


def search_hits_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each saved query's matches by subreddit and month."""
    inputs = Inputs(spark, data_dir)
    return search_reports.count_hits_by_month(inputs.silver(), inputs.query_terms())


def searches_without_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zero-result searches with their request counts."""
    inputs = Inputs(spark, data_dir)
    return search_reports.find_zero_result_searches(
        inputs.corpus(), inputs.table("search_requests")
    )
