"""DuckDB reference queries for the streaming jobs' final output, defined over the input tables."""

from postlake.jobs.corpus_sql import POSTINGS, postings_sql
from postlake.jobs.ingest_sql import RECORDS_WITH_ID
from postlake.jobs.keywords_sql import SAVED_QUERIES, matches_sql
from postlake.jobs.vectors_sql import ENCODED_POSTS

INDEXED_AND_ENCODED_POSTS = f"""
SELECT post_id, coalesce(list(lexeme ORDER BY lexeme) FILTER (lexeme IS NOT NULL), []) AS lexemes,
       coalesce(sum(len(positions)), 0)::INT AS n_positions, embedding_text
FROM ({ENCODED_POSTS}) LEFT JOIN ({POSTINGS}) USING (post_id) GROUP BY post_id, embedding_text"""

DAILY_ACTIVITY = f"""
SELECT subreddit, created_utc::DATE AS created_day, count(*) AS n_rows,
       count(DISTINCT post_id) AS n_posts,
       count(*) FILTER (ingested_at > created_utc + INTERVAL 7 DAY) AS n_late
FROM ({RECORDS_WITH_ID}) WHERE created_utc IS NOT NULL GROUP BY ALL"""

_POST_VERSIONS = f"""
SELECT DISTINCT
       struct_pack(post_id, ingested_at, text := hash(title_clean, text_clean)) AS sighting,
       title_clean, text_clean
FROM ({RECORDS_WITH_ID})"""

SAVED_SEARCH_ALERTS = f"""
SELECT query_id, sighting.post_id AS post_id, min(sighting.ingested_at) AS first_seen,
       max(bm25) AS best_bm25
FROM ({matches_sql(SAVED_QUERIES, postings_sql(_POST_VERSIONS, "sighting"), "sighting")}) GROUP BY ALL"""
