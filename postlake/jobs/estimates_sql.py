"""DuckDB reference queries over the input tables, giving exact results for the approximate jobs."""

from postlake.jobs.corpus_sql import POSTINGS
from postlake.jobs.ingest_sql import SILVER_POSTS
from postlake.jobs.keywords_sql import KEYWORD_MATCHES, QUERY_TERMS

EXACT_COMMUNITY_PROFILES = f"""
SELECT grouping(subreddit) = 1 AS is_total, subreddit, count(*) AS n_posts,
       count(DISTINCT author_id) AS n_authors,
       len(list_distinct(flatten(list(lexemes)))) AS n_lexemes,
       coalesce(list(score ORDER BY score) FILTER (score IS NOT NULL), []) AS scores
FROM ({SILVER_POSTS}) LEFT JOIN (
    SELECT post_id, list(lexeme) AS lexemes FROM ({POSTINGS}) GROUP BY post_id) USING (post_id)
GROUP BY ROLLUP (subreddit)"""

LEXEME_COUNTS_BY_MONTH = f"""
SELECT *, sum(n) OVER (PARTITION BY month_start) AS month_total FROM (
    SELECT date_trunc('month', created_utc)::DATE AS month_start, lexeme, sum(len(positions)) AS n
    FROM ({SILVER_POSTS}) JOIN ({POSTINGS}) USING (post_id)
    WHERE created_utc IS NOT NULL GROUP BY ALL)"""

EXACT_MATCH_COUNTS = f"""
WITH sizes AS (SELECT lexeme, count(*) AS n FROM ({POSTINGS}) GROUP BY lexeme),
terms AS (SELECT query_id, unnest(terms) AS lexeme FROM ({QUERY_TERMS}))
SELECT query_id, coalesce(rarest, 0) AS rarest_term_posts, coalesce(matches, 0) AS n_matches
FROM search_queries
LEFT JOIN (SELECT query_id, min(coalesce(n, 0)) AS rarest
           FROM terms LEFT JOIN sizes USING (lexeme) GROUP BY query_id) USING (query_id)
LEFT JOIN (SELECT query_id, count(*) AS matches FROM ({KEYWORD_MATCHES}) GROUP BY query_id)
USING (query_id) ORDER BY query_id"""
