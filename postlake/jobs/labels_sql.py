"""DuckDB reference queries for the label jobs, defined over the input tables."""

from postlake.jobs.ingest_sql import null_if_missing_sql

_WHITESPACE_PATTERN = r"[\p{Z}\t-\r\x{85}]+"

SHEET_EVENTS = f"""
SELECT * FROM (
    SELECT 'post' AS item_type, {null_if_missing_sql("post_id")} AS item_id, task_name,
           regexp_replace({null_if_missing_sql("cell")}, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g') AS label_value,
           {null_if_missing_sql("annotator")} AS annotator_id, 'human' AS label_source,
           NULL::DOUBLE AS confidence, 'v1' AS guideline_ver, TIMESTAMP '2024-06-01' AS created_at,
           'gold_20240601_000000' AS run_id
    FROM (UNPIVOT label_sheet
          ON COLUMNS(* EXCLUDE (post_id, annotator, subreddit, created_at, notes, stance_details))
          INTO NAME task_name VALUE cell))
WHERE item_id IS NOT NULL AND label_value != ''"""

LOG_GROWTH = f"""
SELECT attempt::INT AS attempt, 'gold_20240601_0' || (attempt - 1) || '0000' AS run_id,
       IF(attempt = 1, 0, per_load) AS events_added,
       (SELECT count(*) FROM label_history) + (attempt - 1) * per_load AS log_events
FROM (SELECT unnest([1, 2, 3]) AS attempt, count(*) AS per_load FROM ({SHEET_EVENTS}))"""

LOAD_SUMMARY = """
WITH events AS (
    SELECT *, created_at > min(created_at) OVER (
        PARTITION BY item_type, item_id, task_name, label_value, annotator_id) AS seen_before
    FROM label_history)
SELECT run_id, min(created_at) AS loaded_at, count(*) AS n_events,
       count(DISTINCT (item_type, item_id)) AS n_items, count(DISTINCT task_name) AS n_tasks,
       count(*) FILTER (seen_before) AS n_seen_before,
       (sum(count(*)) OVER (ORDER BY min(created_at), run_id))::BIGINT AS log_events
FROM events GROUP BY run_id"""

CURRENT_LABELS = """
SELECT item_type, item_id, task_name, annotator_id, label_value, guideline_ver, created_at,
       count(*) OVER voter AS n_events, count(DISTINCT label_value) OVER voter AS n_values
FROM label_history
WINDOW voter AS (PARTITION BY item_type, item_id, task_name, annotator_id)
QUALIFY row_number() OVER (
    voter ORDER BY created_at DESC, label_value DESC, guideline_ver DESC NULLS LAST) = 1"""

LABEL_CONSENSUS = f"""
WITH tally AS (
    SELECT item_type, item_id, task_name, label_value, count(*) AS n,
           n = max(n) OVER (PARTITION BY item_type, item_id, task_name) AS leads
    FROM ({CURRENT_LABELS}) GROUP BY item_type, item_id, task_name, label_value)
SELECT item_type, item_id, task_name,
       IF(count(*) FILTER (leads) = 1, max(label_value) FILTER (leads), NULL) AS label_value,
       sum(n)::BIGINT AS n_votes, count(*) AS n_values, max(n) AS top_votes
FROM tally GROUP BY item_type, item_id, task_name"""

_VOTES_WITH_ANNOTATOR = (
    f"SELECT * FROM ({CURRENT_LABELS}) WHERE annotator_id IS NOT NULL"
)

ANNOTATOR_AGREEMENT = f"""
WITH votes AS MATERIALIZED ({_VOTES_WITH_ANNOTATOR}),
shared AS (
    SELECT task_name, a.annotator_id AS annotator_a, b.annotator_id AS annotator_b,
           count(*) AS n_items, count(*) FILTER (a.label_value = b.label_value) AS n_agree,
           histogram(a.label_value) AS by_a, histogram(b.label_value) AS by_b
    FROM votes a JOIN votes b USING (item_type, item_id, task_name)
    WHERE a.annotator_id < b.annotator_id GROUP BY ALL)
SELECT task_name, annotator_a, annotator_b, n_items, n_agree,
       (n_items * n_agree - chance) / nullif(n_items * n_items - chance, 0) AS kappa
FROM (SELECT *, list_sum([by_a[v] * coalesce(by_b[v], 0) FOR v IN map_keys(by_a)]) AS chance
      FROM shared)"""

TASK_RELIABILITY = f"""
WITH votes AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY item_type, item_id, task_name) AS m
    FROM ({_VOTES_WITH_ANNOTATOR}) QUALIFY m >= 2),
observed AS (
    SELECT task_name, count(DISTINCT (item_type, item_id)) AS n_items,
           sum((a.label_value != b.label_value)::INT / (a.m - 1)) AS disagreement
    FROM votes a JOIN votes b USING (item_type, item_id, task_name) GROUP BY task_name),
expected AS (
    SELECT task_name, sum(n)::BIGINT AS n_votes, sum(n) * sum(n) - sum(n * n) AS by_chance
    FROM (SELECT task_name, count(*) AS n FROM votes GROUP BY task_name, label_value)
    GROUP BY task_name)
SELECT task_name, n_items, n_votes,
       (by_chance - (n_votes - 1) * disagreement) / nullif(by_chance, 0) AS alpha
FROM observed JOIN expected USING (task_name)"""

GUIDELINE_CHANGES = """
WITH latest AS (
    SELECT * FROM label_history QUALIFY row_number() OVER (
        PARTITION BY item_type, item_id, task_name, annotator_id, guideline_ver
        ORDER BY created_at DESC, label_value DESC) = 1)
SELECT task_name, older.label_value AS old_value, newer.label_value AS new_value,
       count(*) AS n_labels,
       count(*) / sum(count(*)) OVER (PARTITION BY task_name, older.label_value) AS share
FROM latest older JOIN latest newer USING (item_type, item_id, task_name, annotator_id)
WHERE older.guideline_ver = 'v1' AND newer.guideline_ver = 'v2'
GROUP BY task_name, older.label_value, newer.label_value"""
