"""DuckDB reference queries for the jobs that join labels to posts, run against the input tables."""

from postlake.jobs.corpus_sql import SEARCHABLE_POSTS
from postlake.jobs.hybrid_sql import HYBRID_RESULTS
from postlake.jobs.ingest_sql import SILVER_POSTS
from postlake.jobs.keywords_sql import KEYWORD_MATCHES
from postlake.jobs.labels_sql import LABEL_CONSENSUS
from postlake.jobs.vectors_sql import STORED_VECTORS

_POST_CONSENSUS = f"""
SELECT item_id AS post_id, task_name, label_value
FROM ({LABEL_CONSENSUS}) WHERE item_type = 'post'"""

RESOLVED_LABELS = f"SELECT * FROM ({_POST_CONSENSUS}) WHERE label_value IS NOT NULL"

LABELLED_POSTS = f"""
SELECT post_id, subreddit, created_utc, title_clean, text_clean,
       list(struct_pack(task_name, label_value) ORDER BY task_name) AS labels
FROM ({SILVER_POSTS}) JOIN ({RESOLVED_LABELS}) USING (post_id) GROUP BY ALL"""

ORPHAN_LABELS = f"""
WITH posts AS MATERIALIZED ({SILVER_POSTS})
SELECT item_id, count(*) AS n_events, count(DISTINCT annotator_id) AS n_annotators,
       max(created_at) AS last_labelled,
       (SELECT min(post_id) FROM posts
        WHERE lower(trim(post_id, ' ')) = lower(trim(item_id, ' '))) AS likely_post_id
FROM label_history WHERE item_type = 'post' AND item_id NOT IN (SELECT post_id FROM posts)
GROUP BY item_id"""

COMMUNITY_COVERAGE = f"""
SELECT subreddit, count(*) AS n_posts, count(text_clean) AS n_with_body,
       count(*) FILTER (n_lexemes > 0) AS n_indexed, count(embedding) AS n_embedded,
       count(embedding) FILTER (n_lexemes > 0) AS n_searchable,
       count(*) FILTER (post_id IN (SELECT item_id FROM label_history WHERE item_type = 'post'))
           AS n_labelled
FROM ({SEARCHABLE_POSTS}) LEFT JOIN ({STORED_VECTORS}) USING (post_id) GROUP BY subreddit"""

LABEL_SHARES = f"""
SELECT subreddit, task_name, label_value, count(*) AS n_posts,
       count(*) / sum(count(*)) OVER (PARTITION BY subreddit, task_name) AS share,
       avg(score) AS mean_score, avg(num_comments) AS mean_comments
FROM ({SILVER_POSTS}) JOIN ({RESOLVED_LABELS}) USING (post_id)
GROUP BY subreddit, task_name, label_value"""

RESULTS_WITH_LABELS = f"""
SELECT query_id, rank, post_id, title, hybrid, coalesce(labels, []) AS labels,
       coalesce(n_tied, 0)::INT AS n_disputed
FROM ({HYBRID_RESULTS}) LEFT JOIN ({LABELLED_POSTS}) USING (post_id)
LEFT JOIN (SELECT post_id, count(*) AS n_tied FROM ({_POST_CONSENSUS})
           WHERE label_value IS NULL GROUP BY post_id) USING (post_id)"""

LABEL_BREAKDOWN = f"""
SELECT query_id, task_name, label_value, count(*) AS n_posts,
       count(*) / sum(count(*)) OVER (PARTITION BY query_id, task_name) AS share, n_matches
FROM (SELECT *, count(*) OVER (PARTITION BY query_id) AS n_matches FROM ({KEYWORD_MATCHES}))
JOIN ({RESOLVED_LABELS}) USING (post_id) GROUP BY query_id, task_name, label_value, n_matches"""
