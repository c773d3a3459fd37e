"""Helpers for building small inputs and comparing results."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postlake.schemas import (
    FILES_SCHEMA,
    INPUT_SCHEMAS,
    LABEL_EVENTS_SCHEMA,
    RAW_POSTS_SCHEMA,
)

CLOCK = datetime(2024, 6, 1)
JANUARY = datetime(2024, 1, 1)
FEBRUARY = datetime(2024, 2, 1)
MAY = datetime(2024, 5, 1)


def make_arrow_table(records, schema):
    """Build an Arrow table from tuples or dicts and a Spark DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in records
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def frame(spark, records, schema):
    return spark.createDataFrame(make_arrow_table(records, schema), schema)


def make_raw_post(post_id, **overrides):
    return {
        "post_id": post_id,
        "source_file": "a.csv",
        "ingested_at": JANUARY,
        **overrides,
    }


def raw_posts(spark, *posts):
    return frame(spark, posts, RAW_POSTS_SCHEMA)


def make_label_event(
    item_id, annotator_id, label_value, created_at=JANUARY, **overrides
):
    return {
        "item_type": "post",
        "item_id": item_id,
        "task_name": "topic",
        "label_value": label_value,
        "annotator_id": annotator_id,
        "label_source": "human",
        "guideline_ver": "v1",
        "created_at": created_at,
        "run_id": f"gold_{created_at:%Y%m%d_%H%M%S}",
        **overrides,
    }


def label_events(spark, *events):
    return frame(spark, events, LABEL_EVENTS_SCHEMA)


def make_uploads(spark, contents, received_at=JANUARY):
    """Build a DataFrame of uploaded files from ``{path: text or bytes}``."""
    bytes_by_path = {
        p: c.encode() if isinstance(c, str) else c for p, c in contents.items()
    }
    return frame(
        spark,
        [(path, received_at, content) for path, content in bytes_by_path.items()],
        FILES_SCHEMA,
    )


def rows(df, *columns):
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sorted((tuple(row.values()) for row in table.to_pylist()), key=_sort_key)


def collect_as_dict(df, key, value):
    return dict(rows(df, key, value))


def run_sql(sql, data_dir):
    """Run a DuckDB query on the input tables in ``data_dir`` and return column names and rows."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        cursor = connection.execute(sql)
        return [column[0] for column in cursor.description], cursor.fetchall()


def assert_same_rows(actual, expected):
    """Assert that two collections of rows match within floating-point tolerance, ignoring order."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _sort_key(value):
    if isinstance(value, dict):
        return _sort_key(list(value.values()))
    if isinstance(value, (list, tuple)):
        return (1, [_sort_key(item) for item in value])
    return (
        (0,)
        if value is None
        else (1, round(value, 7) if isinstance(value, float) else value)
    )


def _is_close(left, right):
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-10)
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_is_close, left, right))
    return left == right
