"""DuckDB SQL that derives the learning jobs' training and held-out labels from the input tables."""

from postlake.jobs.ingest_sql import SILVER_POSTS
from postlake.jobs.labelled_sql import RESOLVED_LABELS

TRAINING_AND_HELD_OUT_LABELS = f"""
SELECT coalesce(created_utc < TIMESTAMP '2024-04-01', false) AS trains, task_name, post_id,
       label_value
FROM ({RESOLVED_LABELS}) JOIN ({SILVER_POSTS}) USING (post_id) ORDER BY post_id"""
