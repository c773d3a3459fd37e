"""DuckDB reference queries for the hybrid search jobs, run against the input tables."""

from postlake.jobs.ingest_sql import SILVER_POSTS
from postlake.jobs.keywords_sql import SAVED_QUERIES, POST_PREVIEWS, matches_sql
from postlake.jobs.labels_sql import SHEET_EVENTS
from postlake.jobs.vectors_sql import ENCODED_VECTORS, STORED_VECTORS, embeddings_sql

_DEFAULT_SETTINGS = (
    "SELECT query_id, 20 AS top_k, 0.6::DOUBLE AS weight FROM search_queries"
)

_WEIGHT_GRID = """
SELECT query_id, 20 AS top_k, unnest(range(0, 101, 10)) / 100 AS weight FROM search_queries"""


def _candidates_sql(queries: str, settings: str, vectors: str = STORED_VECTORS) -> str:
    """Build SQL for fused candidate scores per ``(query_id, top_k, weight)`` settings row."""
    return f"""
        WITH chosen AS (
            SELECT query_id, top_k, weight, post_id, bm25,
                   list_inner_product(post.embedding, query.embedding) AS cosine
            FROM ({matches_sql(queries)}) JOIN ({settings}) USING (query_id)
            JOIN ({vectors}) post USING (post_id)
            JOIN ({embeddings_sql(queries, "query_id", "query_text")}) query USING (query_id)
            QUALIFY row_number() OVER (
                PARTITION BY query_id, weight ORDER BY bm25 DESC, post_id) <= 5::BIGINT * top_k),
        rescaled AS (
            SELECT *,
                coalesce((bm25 - min(bm25) OVER one)
                    / nullif(max(bm25) OVER one - min(bm25) OVER one, 0), 1) AS bm25_norm,
                coalesce((cosine - min(cosine) OVER one)
                    / nullif(max(cosine) OVER one - min(cosine) OVER one, 0), 1) AS cosine_norm
            FROM chosen WINDOW one AS (PARTITION BY query_id, weight))
        SELECT *, weight * bm25_norm + (1 - weight) * cosine_norm AS hybrid,
               (row_number() OVER (
                   PARTITION BY query_id, weight
                   ORDER BY round(hybrid, 9) DESC, post_id))::INT AS rank
        FROM rescaled"""


def _results_sql(queries: str, settings: str, vectors: str = STORED_VECTORS) -> str:
    return f"""
        SELECT query_id, rank, post_id, subreddit, title, snippet, bm25, cosine, hybrid
        FROM ({_candidates_sql(queries, settings, vectors)}) JOIN ({POST_PREVIEWS}) USING (post_id)
        WHERE rank <= top_k"""


def _ranking_metrics_sql(grade_filter: str) -> str:
    return f"""
        WITH gains AS MATERIALIZED (
            SELECT query_id, post_id, avg(grade) AS gain,
                   row_number() OVER (PARTITION BY query_id ORDER BY gain DESC) AS best_rank
            FROM (SELECT DISTINCT * FROM relevance_grades WHERE grade BETWEEN 0 AND 3 AND {grade_filter})
            GROUP BY query_id, post_id),
        ideals AS (
            SELECT query_id, sum(gain / log2(best_rank + 1)) AS ideal
            FROM gains WHERE best_rank <= 20 GROUP BY query_id HAVING ideal > 0)
        SELECT query_id, round(weight * 100)::INT AS weight_percent, count(rank)::INT AS n_results,
               count(gain)::INT AS n_graded, coalesce(sum(gain / log2(rank + 1)), 0) AS dcg,
               dcg / ideal AS ndcg
        FROM ({_WEIGHT_GRID}) JOIN ideals USING (query_id)
        LEFT JOIN (SELECT * FROM ({_candidates_sql(SAVED_QUERIES, _WEIGHT_GRID)}) WHERE rank <= 20)
            USING (query_id, weight)
        LEFT JOIN gains USING (query_id, post_id) GROUP BY query_id, weight, ideal"""


CANDIDATE_SCORES = f"""
SELECT query_id, post_id, bm25, cosine, bm25_norm, cosine_norm, hybrid, rank
FROM ({_candidates_sql(SAVED_QUERIES, _DEFAULT_SETTINGS)})"""

HYBRID_RESULTS = _results_sql(SAVED_QUERIES, _DEFAULT_SETTINGS)

_ONE_QUERY = "SELECT 0 AS query_id, 'garden soil' AS query_text, 10 AS top_k, 0.6::DOUBLE AS weight"

ONE_QUERY_RESULTS = (
    f"SELECT * EXCLUDE (query_id) FROM ({_results_sql(_ONE_QUERY, _ONE_QUERY)})"
)

_VALID_REQUESTS = """
SELECT DISTINCT request_id AS query_id, query_text, coalesce(top_k, 20) AS top_k,
       coalesce(bm25_weight, 0.6) AS weight
FROM search_requests WHERE weight BETWEEN 0 AND 1"""

REQUEST_RESULTS = f"""
SELECT query_id AS request_id, * EXCLUDE (query_id)
FROM ({_results_sql(_VALID_REQUESTS, _VALID_REQUESTS)})"""

RESULTS_WITH_OWN_VECTORS = _results_sql(
    SAVED_QUERIES, _DEFAULT_SETTINGS, ENCODED_VECTORS
)

LAYER_COUNTS = f"""
WITH sizes AS MATERIALIZED (
    SELECT (SELECT count(*) FROM raw_posts) AS n_raw,
           (SELECT count(*) FROM ({SILVER_POSTS})) AS n_posts,
           (SELECT count(*) FROM ({SHEET_EVENTS})) AS n_events,
           (SELECT count(*) FROM ({RESULTS_WITH_OWN_VECTORS})) AS n_results)
SELECT step::INT AS step,
       ['build', 'search', 'embed', 'search', 'gold', 'build', 'search'][step] AS command,
       n_raw AS bronze_rows, n_posts AS silver_rows, n_posts AS serving_rows,
       IF(step BETWEEN 3 AND 5, n_posts, 0) AS embedded_posts,
       IF(step >= 5, n_events, 0) AS label_events,
       CASE WHEN step = 4 THEN n_results WHEN command = 'search' THEN 0 END AS result_rows
FROM (SELECT *, unnest(range(1, 8)) AS step FROM sizes)"""

QUALITY_BY_WEIGHT = _ranking_metrics_sql("true")

UNGRADED_RESULTS = f"""
SELECT query_id, post_id, min(rank) AS best_rank, count(*)::INT AS n_weights,
       sum(1 / log2(rank + 1)) / 11 AS influence
FROM ({_candidates_sql(SAVED_QUERIES, _WEIGHT_GRID)})
ANTI JOIN (SELECT * FROM relevance_grades WHERE grade BETWEEN 0 AND 3) USING (query_id, post_id)
WHERE rank <= 20 GROUP BY query_id, post_id"""

FUSION_WEIGHTS = f"""
SELECT weight_percent::INT AS weight_percent, train_ndcg, test_ndcg,
       row_number() OVER (ORDER BY round(train_ndcg, 9) DESC, abs(weight_percent - 60),
                          weight_percent) = 1 AS chosen
FROM range(0, 101, 10) weights(weight_percent)
LEFT JOIN (SELECT weight_percent, avg(ndcg) AS train_ndcg
           FROM ({_ranking_metrics_sql("graded_at < TIMESTAMP '2024-04-01'")})
           GROUP BY 1) USING (weight_percent)
LEFT JOIN (SELECT weight_percent, avg(ndcg) AS test_ndcg
           FROM ({_ranking_metrics_sql("graded_at >= TIMESTAMP '2024-04-01'")})
           GROUP BY 1) USING (weight_percent)
"""

MEAN_GRADES = """
SELECT query_id, post_id, avg(grade) FILTER (graded_at < TIMESTAMP '2024-04-01') AS earlier,
       avg(grade) AS overall
FROM (SELECT DISTINCT * FROM relevance_grades WHERE grade BETWEEN 0 AND 3) GROUP BY ALL"""

RESULTS_AFTER_EACH_DELIVERY = f"""
SELECT 1 AS delivery, * FROM (
    WITH raw_posts AS (FROM main.raw_posts WHERE ingested_at < TIMESTAMP '2024-05-01')
    {RESULTS_WITH_OWN_VECTORS})
UNION ALL SELECT 2, * FROM ({RESULTS_WITH_OWN_VECTORS})"""
