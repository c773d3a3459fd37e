"""DuckDB reference queries for the keyword jobs, run against the input tables."""

from postlake.jobs.corpus_sql import POSTINGS, postings_sql
from postlake.jobs.ingest_sql import SILVER_POSTS
from postlake.jobs.vectors_sql import STORED_VECTORS

SAVED_QUERIES = "SELECT * FROM search_queries"

POST_PREVIEWS = f"""
SELECT post_id, subreddit, title_clean AS title, left(coalesce(text_clean, ''), 300) AS snippet
FROM ({SILVER_POSTS})"""


def query_terms_sql(queries: str) -> str:
    """Build SQL that returns the sorted terms for each ``(query_id, query_text)`` row."""
    return f"""
        SELECT query_id, coalesce(found, []) AS terms, len(terms)::INT AS n_terms
        FROM ({queries}) LEFT JOIN (
            SELECT query_id, list_sort(list(lexeme)) AS found
            FROM ({postings_sql(queries, "query_id", "query_text")}) GROUP BY query_id)
        USING (query_id)"""


def matches_sql(queries: str, postings: str = POSTINGS, key: str = "post_id") -> str:
    """Build SQL that returns each query's matches, scored by cover density.

    The shortest span starting at a hit ends at the maximum of each term's first position at or
    after that hit. Among spans with the same end, only the one that starts last is a minimal cover.
    """
    return f"""
        WITH held AS MATERIALIZED (
            SELECT query_id, {key}, list(positions) AS per_term
            FROM (SELECT query_id, n_terms, unnest(terms) AS lexeme FROM ({query_terms_sql(queries)}))
            JOIN ({postings}) USING (lexeme)
            GROUP BY query_id, {key}, n_terms HAVING count(*) = n_terms),
        starts AS (SELECT *, flatten(per_term) AS hits, unnest(hits) AS start FROM held),
        spans AS (
            SELECT *, [list_min([p FOR p IN places IF p >= start]) FOR places IN per_term] AS firsts
            FROM starts),
        covers AS (
            SELECT query_id, {key}, hits, list_max(firsts) AS stop, max(start) AS start
            FROM spans WHERE list_count(firsts) = len(firsts) GROUP BY ALL)
        SELECT query_id, {key}, len(hits)::INT AS n_hits, count(*)::INT AS n_covers,
               round(sum(0.1::DOUBLE / (
                   2 + stop - start - len([p FOR p IN hits IF p BETWEEN start AND stop]))),
                   9) AS bm25
        FROM covers GROUP BY query_id, {key}, hits"""


QUERY_TERMS = query_terms_sql(SAVED_QUERIES)

KEYWORD_MATCHES = matches_sql(SAVED_QUERIES)

KEYWORD_RESULTS = f"""
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY bm25 DESC, post_id))::INT AS rank,
       post_id, subreddit, title, snippet, bm25, count(*) OVER (PARTITION BY query_id) AS n_matches
FROM ({KEYWORD_MATCHES}) JOIN ({POST_PREVIEWS}) USING (post_id) QUALIFY rank <= 20"""

OKAPI_RESULTS = f"""
WITH entries AS MATERIALIZED (
    SELECT lexeme, post_id, len(positions) AS tf, count(*) OVER (PARTITION BY lexeme) AS df,
           sum(tf) OVER (PARTITION BY post_id) AS length,
           (SELECT count(*) FROM ({SILVER_POSTS})) AS n, sum(tf) OVER () AS all_words
    FROM ({POSTINGS})),
scores AS (
    SELECT query_id, post_id,
           sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * tf * 2.2
               / (tf + 1.2 * (0.25 + 0.75 * length / (all_words / n)))) AS okapi
    FROM (SELECT query_id, n_terms, unnest(terms) AS lexeme FROM ({QUERY_TERMS}))
    JOIN entries USING (lexeme) GROUP BY query_id, post_id, n_terms HAVING count(*) = n_terms)
SELECT query_id,
       (row_number() OVER (
           PARTITION BY query_id ORDER BY round(okapi, 9) DESC, post_id))::INT AS rank,
       post_id, okapi
FROM scores QUALIFY rank <= 20"""

LEXICAL_CANDIDATES = f"""
SELECT query_id, post_id,
       (row_number() OVER (
           PARTITION BY query_id ORDER BY bm25 DESC, post_id))::INT AS candidate_rank,
       bm25
FROM ({KEYWORD_MATCHES}) JOIN ({STORED_VECTORS}) USING (post_id) QUALIFY candidate_rank <= 100"""

SEARCH_FUNNEL = f"""
WITH counted AS (
    SELECT query_id, terms, n_terms, count(post_id) AS n_matches, count(embedding) AS n_embedded
    FROM ({QUERY_TERMS}) LEFT JOIN ({KEYWORD_MATCHES}) USING (query_id)
    LEFT JOIN ({STORED_VECTORS}) USING (post_id) GROUP BY ALL)
SELECT query_id, n_terms, n_matches, n_embedded, least(n_embedded, 100)::INT AS n_candidates,
       least(n_embedded, 20)::INT AS n_results,
       CASE WHEN n_terms = 0 THEN 'no_terms'
            WHEN query_id IN (
                SELECT query_id FROM (SELECT query_id, unnest(terms) AS lexeme FROM counted)
                ANTI JOIN ({POSTINGS}) USING (lexeme)) THEN 'unknown_term'
            WHEN n_matches = 0 THEN 'no_match' WHEN n_embedded = 0 THEN 'not_embedded'
            ELSE 'found' END AS outcome
FROM counted"""

HITS_BY_MONTH = f"""
WITH placed AS (
    SELECT post_id, subreddit, date_trunc('month', created_utc)::DATE AS month_start,
           count(*) OVER (PARTITION BY subreddit, month_start) AS n_posts
    FROM ({SILVER_POSTS}))
SELECT query_id, subreddit, month_start, count(*) AS n_matches, n_posts,
       count(*) / n_posts AS match_share, max(bm25) AS best_bm25
FROM ({KEYWORD_MATCHES}) JOIN placed USING (post_id)
GROUP BY query_id, subreddit, month_start, n_posts"""

_REQUESTS = "SELECT DISTINCT request_id AS query_id, query_text, requested_at FROM search_requests"

UNANSWERED_SEARCHES = f"""
WITH outcomes AS (
    SELECT query_id, terms, requested_at, count(post_id) AS n_matches,
           count(embedding) AS n_embedded
    FROM ({_REQUESTS}) JOIN ({query_terms_sql(_REQUESTS)}) USING (query_id)
    LEFT JOIN ({matches_sql(_REQUESTS)}) USING (query_id)
    LEFT JOIN ({STORED_VECTORS}) USING (post_id) GROUP BY ALL)
SELECT coalesce(array_to_string(terms, ' '), '') AS terms, count(*) AS n_requests,
       max(requested_at) AS last_requested, max(n_matches) AS n_unembedded
FROM outcomes WHERE n_embedded = 0 GROUP BY 1"""
