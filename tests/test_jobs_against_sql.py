"""Compare every job expressible in SQL with its DuckDB reference query, row by row."""

import pytest

from postlake.jobs import (
    corpus,
    corpus_sql,
    hybrid,
    hybrid_sql,
    ingest_sql,
    keywords,
    keywords_sql,
    labelled,
    labelled_sql,
    labels,
    labels_sql,
    streams,
    streams_sql,
)
from tests.event_log import logged
from tests.support import assert_same_rows, rows, run_sql

JOBS_AND_SQL = {
    corpus.build_searchable_posts: corpus_sql.SEARCHABLE_POSTS,
    corpus.build_restart_after_stop: corpus_sql.POSTS_AFTER_RESTART,
    corpus.lexical_vectors: corpus_sql.LEXICAL_VECTORS,
    corpus.postings_index: corpus_sql.POSTINGS,
    corpus.postings_merge_deliveries: corpus_sql.POSTING_CHANGES,
    corpus.lexeme_statistics: corpus_sql.LEXEME_STATISTICS,
    keywords.query_terms: keywords_sql.QUERY_TERMS,
    keywords.keyword_matches: keywords_sql.KEYWORD_MATCHES,
    keywords.keyword_search: keywords_sql.KEYWORD_RESULTS,
    keywords.okapi_bm25_search: keywords_sql.OKAPI_RESULTS,
    keywords.lexical_candidates: keywords_sql.LEXICAL_CANDIDATES,
    keywords.search_funnel: keywords_sql.SEARCH_FUNNEL,
    keywords.search_hits_by_month: keywords_sql.HITS_BY_MONTH,
    keywords.searches_without_results: keywords_sql.UNANSWERED_SEARCHES,
    hybrid.hybrid_search: hybrid_sql.HYBRID_RESULTS,
    hybrid.hybrid_search_one_query: hybrid_sql.ONE_QUERY_RESULTS,
    hybrid.hybrid_search_requests: hybrid_sql.REQUEST_RESULTS,
    hybrid.build_embed_search: hybrid_sql.RESULTS_WITH_OWN_VECTORS,
    hybrid.search_after_merge: hybrid_sql.RESULTS_AFTER_EACH_DELIVERY,
    hybrid.run_commands_layer_counts: hybrid_sql.LAYER_COUNTS,
    hybrid.candidate_scores: hybrid_sql.CANDIDATE_SCORES,
    hybrid.search_quality_by_weight: hybrid_sql.QUALITY_BY_WEIGHT,
    hybrid.results_to_grade: hybrid_sql.UNGRADED_RESULTS,
    hybrid.learn_fusion_weight: hybrid_sql.FUSION_WEIGHTS,
    labels.gold_load_multi_annotator: labels_sql.SHEET_EVENTS,
    labels.gold_reload_and_restart: labels_sql.LOG_GROWTH,
    labels.label_load_summary: labels_sql.LOAD_SUMMARY,
    labels.current_labels: labels_sql.CURRENT_LABELS,
    labels.label_consensus: labels_sql.LABEL_CONSENSUS,
    labels.annotator_agreement: labels_sql.ANNOTATOR_AGREEMENT,
    labels.task_reliability: labels_sql.TASK_RELIABILITY,
    labels.label_changes_between_guidelines: labels_sql.GUIDELINE_CHANGES,
    labelled.labelled_posts: labelled_sql.LABELLED_POSTS,
    labelled.orphan_labels: labelled_sql.ORPHAN_LABELS,
    labelled.community_coverage: labelled_sql.COMMUNITY_COVERAGE,
    labelled.label_shares_by_community: labelled_sql.LABEL_SHARES,
    labelled.search_results_with_labels: labelled_sql.RESULTS_WITH_LABELS,
    labelled.search_label_breakdown: labelled_sql.LABEL_BREAKDOWN,
    streams.stream_silver_upsert: ingest_sql.SILVER_POSTS_WITH_INGESTION_TIME,
    streams.stream_searchable_posts: streams_sql.INDEXED_AND_ENCODED_POSTS,
    streams.stream_community_activity: streams_sql.DAILY_ACTIVITY,
    streams.stream_saved_search_alerts: streams_sql.SAVED_SEARCH_ALERTS,
    streams.stream_search_requests: hybrid_sql.REQUEST_RESULTS,
    streams.stream_label_consensus: labels_sql.LABEL_CONSENSUS,
}


@pytest.mark.parametrize("job", JOBS_AND_SQL, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, mixed_dir, tmp_path, job):
    columns, expected = run_sql(JOBS_AND_SQL[job], mixed_dir)
    with logged(spark, tmp_path / "events") as metrics:
        result_df = job(spark, mixed_dir)
        assert result_df.columns == columns
        assert_same_rows(rows(result_df), expected)
    assert "Scan parquet" in metrics.operators()
    assert not metrics.operators() & {
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    }
