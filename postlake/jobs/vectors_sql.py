"""DuckDB reference queries for the vector jobs, defined over the input tables."""

from postlake.jobs.corpus_sql import tokens_sql
from postlake.jobs.ingest_sql import (
    RECORDS_WITH_ID,
    EARLIER_SILVER_POSTS,
    DEDUP_ORDER,
    SILVER_POSTS,
    SILVER_POSTS_AS_TEXT,
)

_ENCODER_TEXT = (
    "coalesce(title_clean, '') || chr(10) || chr(10) || coalesce(text_clean, '')"
)


def l2_norm_sql(vector_expr: str) -> str:
    """Return a SQL expression for the L2 norm of a vector."""
    return f"sqrt(list_sum([x * x FOR x IN {vector_expr}]))"


def embeddings_sql(source_sql: str, key: str, text_expr: str) -> str:
    """Return a query that computes ``(<key>, known_tokens, embedding)`` for each source row."""
    return f"""
        WITH found AS (
            SELECT {key}, weights
            FROM (SELECT {key}, unnest({tokens_sql(text_expr)}) AS token FROM ({source_sql}))
            JOIN token_vectors USING (token)),
        sums AS (
            SELECT {key}, dimension, count(*) AS n, sum(weights[dimension]::DOUBLE) AS total
            FROM (SELECT *, unnest(range(1, 33)) AS dimension FROM found) GROUP BY ALL),
        summed AS (
            SELECT {key}, max(n) AS n, list(total ORDER BY dimension) AS totals,
                   sqrt(sum(total * total)) AS norm
            FROM sums GROUP BY {key})
        SELECT {key}, coalesce(n, 0)::INT AS known_tokens,
               IF(norm > 0, [x / norm FOR x IN totals], [0::DOUBLE FOR x IN range(32)]) AS embedding
        FROM ({source_sql}) LEFT JOIN summed USING ({key})"""


def _vector_to_text_sql(vector_expr: str) -> str:
    formatted = (
        f"[replace(printf('%.6f', y), '-0.000000', '0.000000') FOR y IN {vector_expr}]"
    )
    return f"'[' || array_to_string({formatted}, ',') || ']'"


ENCODER_TEXTS = f"""
SELECT post_id, {_ENCODER_TEXT} AS encoder_text, length(encoder_text)::INT AS n_chars
FROM ({SILVER_POSTS})"""

QUERY_VECTORS = embeddings_sql("SELECT * FROM search_queries", "query_id", "query_text")

ENCODED_POSTS = f"""
SELECT post_id, {_vector_to_text_sql("embedding")} AS embedding_text
FROM ({embeddings_sql(SILVER_POSTS, "post_id", _ENCODER_TEXT)})"""

ENCODED_VECTORS = (
    f"SELECT post_id, embedding_text::DOUBLE[] AS embedding FROM ({ENCODED_POSTS})"
)

PUBLISHED_POSTS_WITH_VECTORS = f"""
SELECT * FROM ({SILVER_POSTS_AS_TEXT}) JOIN ({ENCODED_POSTS}) USING (post_id)"""

REENCODED_POSTS = f"""
SELECT post_id, CASE WHEN earlier_text IS NULL THEN 'new'
                     WHEN earlier_text != encoder_text THEN 'changed' ELSE 'reused' END AS action,
       embedding_text
FROM ({ENCODED_POSTS}) JOIN ({ENCODER_TEXTS}) USING (post_id)
LEFT JOIN (SELECT post_id, {_ENCODER_TEXT} AS earlier_text FROM ({EARLIER_SILVER_POSTS}))
USING (post_id)"""

_DELIVERIES = rf"""
WITH stripped AS (
    SELECT *, regexp_replace(embedding_text, '^[[:space:]]+|[[:space:]]+$', '', 'g') AS bare,
           [regexp_replace(piece, '^[[:space:]]+|[[:space:]]+$', '', 'g')
            FOR piece IN string_split(IF(bare LIKE '[%]', bare[2:-2], bare), ',')] AS pieces
    FROM post_vectors)
SELECT post_id, encoded_at, embedding_text, CASE
           WHEN pieces IS NULL OR pieces = [''] THEN 'blank'
           WHEN NOT list_bool_and([
               regexp_full_match(piece, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
               AND coalesce(isfinite(try_cast(piece AS DOUBLE)), false) FOR piece IN pieces])
           THEN 'malformed'
           WHEN len(pieces) != 32 THEN 'wrong_length' ELSE 'ok' END AS status,
       CASE WHEN status = 'ok' THEN [try_cast(piece AS DOUBLE) FOR piece IN pieces] END AS embedding
FROM stripped"""

CHECKED_DELIVERIES = f"""
SELECT post_id, encoded_at, status, embedding, {l2_norm_sql("embedding")} AS norm
FROM ({_DELIVERIES})"""

ATTACHED_VECTORS = f"""
WITH latest AS (
    SELECT *, min(encoded_at) OVER (PARTITION BY post_id) AS first_at
    FROM ({_DELIVERIES}) WHERE status = 'ok'
    QUALIFY row_number() OVER (
        PARTITION BY post_id ORDER BY encoded_at DESC, embedding_text DESC) = 1)
SELECT post_id, embedding, encoded_at,
       CASE WHEN encoded_at IS NULL THEN 'none'
            WHEN encoded_at < TIMESTAMP '2024-04-01' THEN 'kept'
            WHEN first_at < TIMESTAMP '2024-04-01' THEN 'replaced' ELSE 'added' END AS action
FROM ({SILVER_POSTS}) LEFT JOIN latest USING (post_id)"""

STORED_VECTORS = (
    f"SELECT post_id, embedding FROM ({ATTACHED_VECTORS}) WHERE action != 'none'"
)

BACKFILLED_VECTORS = f"""
SELECT post_id, IF(stored.embedding IS NULL, 'encoded', 'kept') AS action,
       coalesce(stored.embedding, embedding_text::DOUBLE[]) AS embedding
FROM ({ENCODED_POSTS}) LEFT JOIN ({STORED_VECTORS}) stored USING (post_id)"""

STALE_VECTORS = f"""
WITH sightings AS (
    SELECT *, {_ENCODER_TEXT} AS text, first_value(text) OVER (
        PARTITION BY post_id ORDER BY greatest(ingested_at, encoded_at), {DEDUP_ORDER}) AS text_then
    FROM ({RECORDS_WITH_ID}) JOIN ({ATTACHED_VECTORS}) USING (post_id) WHERE encoded_at IS NOT NULL)
SELECT post_id, count(DISTINCT text) AS n_texts, min(ingested_at) AS first_scraped, encoded_at,
       min(ingested_at) FILTER (text = encoder_text AND ingested_at > encoded_at) AS text_since
FROM sightings JOIN ({ENCODER_TEXTS}) USING (post_id)
WHERE text_then != encoder_text GROUP BY post_id, encoded_at"""

UNIT_VECTORS = f"""
SELECT post_id, norm, {_vector_to_text_sql("[IF(norm = 0, 0, x / norm) FOR x IN embedding]")} AS embedding_text
FROM (SELECT *, {l2_norm_sql("embedding")} AS norm FROM ({STORED_VECTORS}))"""
