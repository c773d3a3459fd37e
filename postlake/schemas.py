"""Schemas and column lists for the input tables and warehouse layers."""

POST_COLUMNS = (
    "post_id",
    "subreddit",
    "author",
    "created_utc",
    "title",
    "selftext",
    "url",
    "score",
    "num_comments",
    "flair",
)

BRONZE_COLUMNS = (
    "run_id",
    "ingested_at",
    "source_file",
    "id",
    "post_id",
    "subreddit",
    "author",
    "created_utc",
    "title",
    "selftext",
    "url",
    "num_comments",
    "score",
    "flair",
)

SILVER_COLUMNS = (
    "post_id",
    "subreddit",
    "author_id",
    "created_utc",
    "title_clean",
    "text_clean",
    "url",
    "score",
    "num_comments",
    "flair",
    "run_id",
    "source_file",
)

RESULT_COLUMNS = (
    "rank",
    "post_id",
    "subreddit",
    "title",
    "snippet",
    "bm25",
    "cosine",
    "hybrid",
)

LEXICAL_TYPE = "array<struct<lexeme:string,positions:array<int>>>"

VECTORS_SCHEMA = "post_id string, embedding array<double>, encoded_at timestamp_ntz"

FILES_SCHEMA = "path string, received_at timestamp_ntz, content binary"

RAW_POSTS_SCHEMA = (
    ", ".join(f"{name} string" for name in POST_COLUMNS)
    + ", source_file string, ingested_at timestamp_ntz"
)

LABEL_EVENTS_SCHEMA = (
    "item_type string, item_id string, task_name string, label_value string, "
    "annotator_id string, label_source string, confidence double, guideline_ver string, "
    "created_at timestamp_ntz, run_id string"
)

# An annotation sheet has no fixed schema: it has one column per labeling task.
INPUT_SCHEMAS = {
    "raw_posts": RAW_POSTS_SCHEMA,
    "post_files": FILES_SCHEMA,
    "post_vectors": "post_id string, embedding_text string, encoded_at timestamp_ntz",
    "token_vectors": "token string, weights array<float>",
    "search_queries": "query_id bigint, query_text string",
    "search_requests": (
        "request_id bigint, query_text string, top_k int, bm25_weight double, "
        "requested_at timestamp_ntz"
    ),
    "label_sheet": None,
    "label_files": FILES_SCHEMA,
    "label_history": LABEL_EVENTS_SCHEMA,
    "relevance_grades": (
        "query_id bigint, post_id string, annotator string, grade int, graded_at timestamp_ntz"
    ),
}
