"""DuckDB reference query for exact semantic search, defined over the input tables."""

from postlake.jobs.keywords_sql import KEYWORD_MATCHES
from postlake.jobs.vectors_sql import QUERY_VECTORS, STORED_VECTORS, l2_norm_sql

SEMANTIC_RESULTS = f"""
WITH queries AS MATERIALIZED (SELECT * FROM ({QUERY_VECTORS}) WHERE {l2_norm_sql("embedding")} > 0),
posts AS MATERIALIZED (SELECT * FROM ({STORED_VECTORS}) WHERE {l2_norm_sql("embedding")} > 0),
best AS (
    SELECT query_id, unnest((
        SELECT min_by(struct_pack(post_id, cosine), (-round(cosine, 9), post_id), 20)
        FROM (SELECT post_id, list_cosine_similarity(posts.embedding, queries.embedding) AS cosine
              FROM posts)), recursive := true)
    FROM queries)
SELECT query_id,
       (row_number() OVER (
           PARTITION BY query_id ORDER BY round(cosine, 9) DESC, post_id))::INT AS rank,
       post_id, cosine, bm25 IS NOT NULL AS has_keywords
FROM best LEFT JOIN ({KEYWORD_MATCHES}) USING (query_id, post_id)"""
