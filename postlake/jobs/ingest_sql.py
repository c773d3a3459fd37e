"""DuckDB reference queries for the ingest jobs, run against the input tables."""

from postlake.functions.cells import MISSING_MARKERS

_MARKERS = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)


def null_if_missing_sql(cell: str) -> str:
    """Build a SQL expression that replaces missing-value markers with null."""
    return f"CASE WHEN {cell} NOT IN ({_MARKERS}) THEN {cell} END"


def _parse_timestamp_sql(cell: str) -> str:
    pattern = r" *\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d(:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?)? *"
    offset = (
        rf"regexp_extract({cell}, '([+-])(\d\d):(\d\d)', ['sign', 'hours', 'minutes'])"
    )
    return rf"""
        CASE WHEN regexp_full_match({cell}, '{pattern}') THEN
            try_cast(trim(regexp_replace({cell}, 'Z|[+-]\d\d:\d\d', '')) AS TIMESTAMP)
            - to_minutes(coalesce(try_cast({offset}.sign || '1' AS INT)
                * (60 * try_cast({offset}.hours AS INT) + try_cast({offset}.minutes AS INT)), 0))
        END"""


def _parse_integer_sql(cell: str) -> str:
    return rf"""
        CASE WHEN regexp_full_match({cell}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
             THEN try_cast(round(try_cast({cell} AS DOUBLE)) AS INT) END"""


BRONZE_POSTS = f"""
SELECT 'run_20240601_000000' AS run_id, ingested_at, source_file,
       {null_if_missing_sql("post_id")} AS id, {null_if_missing_sql("post_id")} AS post_id,
       {null_if_missing_sql("subreddit")} AS subreddit, {null_if_missing_sql("author")} AS author,
       {_parse_timestamp_sql("created_utc")} AS created_utc, {null_if_missing_sql("title")} AS title,
       {null_if_missing_sql("selftext")} AS selftext, {null_if_missing_sql("url")} AS url,
       {_parse_integer_sql("num_comments")} AS num_comments, {_parse_integer_sql("score")} AS score,
       {null_if_missing_sql("flair")} AS flair
FROM raw_posts"""

_CLEANED_RECORDS = rf"""
SELECT *, author AS author_id,
       CASE WHEN NOT regexp_full_match(title, '\p{{Zs}}*') THEN title END AS title_clean,
       CASE WHEN lower(regexp_replace(selftext, '^\p{{Zs}}+|\p{{Zs}}+$', '', 'g'))
                 NOT IN ('', '[deleted]', '[removed]') THEN selftext END AS text_clean
FROM ({BRONZE_POSTS})"""

RECORDS_WITH_ID = f"SELECT * FROM ({_CLEANED_RECORDS}) WHERE post_id IS NOT NULL"

DEDUP_ORDER = """
    created_utc DESC NULLS LAST, ingested_at DESC, score DESC NULLS LAST,
    num_comments DESC NULLS LAST, subreddit DESC NULLS LAST, author DESC NULLS LAST,
    title DESC NULLS LAST, selftext DESC NULLS LAST, url DESC NULLS LAST, flair DESC NULLS LAST,
    source_file DESC"""

_IS_LATEST_RECORD = (
    f"row_number() OVER (PARTITION BY post_id ORDER BY {DEDUP_ORDER}) = 1"
)

_SILVER_COLUMNS = """
       post_id, subreddit, author_id, created_utc, title_clean, text_clean, url, score,
       num_comments, flair, run_id, source_file"""

SILVER_POSTS = (
    f"SELECT {_SILVER_COLUMNS} FROM ({RECORDS_WITH_ID}) QUALIFY {_IS_LATEST_RECORD}"
)

SILVER_POSTS_WITH_INGESTION_TIME = f"""
SELECT {_SILVER_COLUMNS}, ingested_at FROM ({RECORDS_WITH_ID}) QUALIFY {_IS_LATEST_RECORD}"""

EARLIER_SILVER_POSTS = f"""
SELECT {_SILVER_COLUMNS} FROM ({RECORDS_WITH_ID})
WHERE ingested_at < TIMESTAMP '2024-04-01' QUALIFY {_IS_LATEST_RECORD}"""

MERGED_SILVER_POSTS = f"""
SELECT * EXCLUDE (ingested_at),
       CASE WHEN post_id NOT IN (SELECT post_id FROM ({EARLIER_SILVER_POSTS})) THEN 'inserted'
            WHEN ingested_at >= TIMESTAMP '2024-04-01' THEN 'updated' ELSE 'kept' END AS action
FROM ({SILVER_POSTS_WITH_INGESTION_TIME})"""

SILVER_POSTS_AS_TEXT = f"""
SELECT * REPLACE (created_utc::VARCHAR AS created_utc, score::VARCHAR AS score,
                  num_comments::VARCHAR AS num_comments)
FROM ({SILVER_POSTS})"""

KEY_VIOLATIONS = f"""
SELECT post_id, CASE WHEN post_id IS NULL THEN 'missing' ELSE 'repeated' END AS violation,
       count(*) AS n_rows, count(DISTINCT source_file) AS n_files
FROM ({BRONZE_POSTS}) GROUP BY post_id HAVING post_id IS NULL OR count(*) > 1"""

_TYPED_CELLS = " UNION ALL ".join(
    f"""SELECT source_file, '{name}' AS column_name, {null_if_missing_sql(name)} AS cell,
               {parse(name)} IS NOT NULL AS parsed FROM raw_posts"""
    for name, parse in (
        ("created_utc", _parse_timestamp_sql),
        ("score", _parse_integer_sql),
        ("num_comments", _parse_integer_sql),
    )
)

CAST_LOSSES = f"""
WITH cells AS ({_TYPED_CELLS}),
commonest AS (
    SELECT source_file, column_name, cell AS commonest_lost FROM cells
    WHERE cell IS NOT NULL AND NOT parsed GROUP BY source_file, column_name, cell
    QUALIFY row_number() OVER (
        PARTITION BY source_file, column_name ORDER BY count(*) DESC, cell) = 1)
SELECT source_file, column_name, count(*) FILTER (cell IS NULL) AS n_missing,
       count(*) FILTER (parsed) AS n_parsed, count(cell) FILTER (NOT parsed) AS n_lost,
       commonest_lost
FROM cells LEFT JOIN commonest USING (source_file, column_name) GROUP BY ALL"""

ROW_RECONCILIATION = f"""
SELECT source_file, count(*) AS bronze_rows, count(*) FILTER (post_id IS NULL) AS no_id_rows,
       count(post_id) FILTER (NOT wins) AS superseded_rows,
       count(post_id) FILTER (wins) AS silver_rows,
       count(post_id) FILTER (wins AND title IS NOT NULL AND title_clean IS NULL) AS titles_blanked,
       count(post_id) FILTER (wins AND selftext IS NOT NULL AND text_clean IS NULL)
           AS bodies_blanked
FROM (SELECT *, {_IS_LATEST_RECORD} AS wins FROM ({_CLEANED_RECORDS})) GROUP BY source_file"""

SUPERSEDED_RECORDS = f"""
SELECT post_id, count(*) AS n_copies, min(ingested_at) AS first_ingested,
       max(ingested_at) AS last_ingested, min(score) AS min_score, max(score) AS max_score,
       max(score) FILTER (wins) AS kept_score, count(DISTINCT text_clean) AS n_bodies,
       count(text_clean) FILTER (wins) = 0 AND count(text_clean) > 0 AS body_lost
FROM (SELECT *, {_IS_LATEST_RECORD} AS wins FROM ({RECORDS_WITH_ID})) GROUP BY post_id HAVING count(*) > 1"""
