"""Compare file ingestion jobs with a Python reference that has its own readers and column lists."""

from dataclasses import dataclass
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from postlake.jobs import corpus, corpus_sql, ingest_sql, labels, streams
from tests.odd_tables import write_tables
from tests.plain_sheets import read_sheet_reference
from tests.support import CLOCK, assert_same_rows, rows, run_sql

# The canonical post columns, followed by the header lines of the two export formats.
HEADER_LINES = [
    "post_id,subreddit,author,created_utc,title,selftext,url,score,num_comments,flair",
    "Post ID,Subreddit,Author,Created (UTC),Title,Text,URL,Score,Number of Comments,Flair",
    "id,subreddit,author,created_utc,title,selftext,url,score,num_comments,link_flair_text",
]
KNOWN_HEADERS = {
    header: column
    for line in HEADER_LINES
    for header, column in zip(line.split(","), HEADER_LINES[0].split(","))
}

# Annotation sheet columns that are not labelling tasks.
IGNORED_COLUMNS = (
    "post_id,Post ID,id,annotator,__annotator__,coder,title,text,selftext,subreddit,created_at,"
    "run_id,notes,stance_details"
).split(",")


@dataclass
class ParsedFile:
    path: str
    received_at: datetime
    problem: str | None
    header: list
    records: list


def read_parsed_files(data_dir, table_name):
    files = pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    return [
        ParsedFile(
            file["path"],
            file["received_at"],
            *read_sheet_reference(file["path"], file["content"]),
        )
        for file in files
    ]


@pytest.fixture(scope="module")
def post_files(mixed_dir):
    return read_parsed_files(mixed_dir, "post_files")


@pytest.fixture(scope="module")
def label_files(mixed_dir):
    return read_parsed_files(mixed_dir, "label_files")


def map_header(header):
    mapped = [
        (KNOWN_HEADERS.get(h), "alias" if h in KNOWN_HEADERS else "dropped")
        for h in header
    ]
    for index, name in enumerate(header):
        is_id_like = name.lower().replace(" ", "") in ("id", "postid", "post_id")
        if is_id_like and "post_id" not in dict(mapped):
            mapped[index] = ("post_id", "fallback")
    return mapped


def get_expected_post_status(file):
    names = [name for name, _ in map_header(file.header) if name]
    if file.problem or "post_id" not in names:
        return file.problem or "no_id_column"
    return "accepted" if len(set(names)) == len(names) else "ambiguous"


def write_raw_posts(output_dir, files, ingested_at=None):
    """Write the accepted files' rows as a ``raw_posts`` table for the reference SQL to query."""
    posts = [
        {
            **{name: cell for (name, _), cell in zip(map_header(file.header), cells)},
            "source_file": file.path,
            "ingested_at": ingested_at or file.received_at,
        }
        for file in files
        if get_expected_post_status(file) == "accepted"
        for _, cells in file.records
    ]
    return write_tables(output_dir, {"raw_posts": posts})


def get_expected_events(
    file, run_time, ignored_columns=IGNORED_COLUMNS, guideline_version="v1"
):
    metadata = (
        "human",
        None,
        guideline_version,
        run_time,
        f"gold_{run_time:%Y%m%d_%H%M%S}",
    )
    row_dicts = (dict(zip(file.header, cells)) for _, cells in file.records)
    return [
        (
            "post",
            row["post_id"],
            task,
            cell.strip(),
            row.get("annotator") or "rater_1",
            *metadata,
        )
        for row in row_dicts
        if row.get("post_id") is not None
        for task, cell in row.items()
        if task not in ignored_columns and cell and cell.strip()
    ]


def test_streamed_files_use_arrival_time_as_ingestion_time(
    spark, mixed_dir, post_files, tmp_path
):
    _, bronze_rows = run_sql(
        ingest_sql.BRONZE_POSTS, write_raw_posts(tmp_path, post_files)
    )
    expected = [(f"run_{row[1]:%Y%m%d_%H%M%S}", *row[1:]) for row in bronze_rows]
    assert_same_rows(rows(streams.stream_bronze_from_files(spark, mixed_dir)), expected)


def test_build_from_files(spark, mixed_dir, post_files, tmp_path):
    _, searchable_rows = run_sql(
        corpus_sql.SEARCHABLE_POSTS, write_raw_posts(tmp_path, post_files, CLOCK)
    )
    expected = [(*row[:-1], None) for row in searchable_rows]
    assert_same_rows(rows(corpus.build_from_files(spark, mixed_dir)), expected)


def test_label_file_check(spark, mixed_dir, label_files):
    def get_expected_status(file):
        if file.problem or "post_id" not in file.header:
            return file.problem or "no_id_column"
        if set(file.header) <= set(IGNORED_COLUMNS):
            return "no_tasks"
        return "loaded" if get_expected_events(file, CLOCK) else "no_events"

    expected = [
        (
            f.path,
            get_expected_status(f),
            None if f.problem else len(f.records),
            len(get_expected_events(f, CLOCK)),
        )
        for f in label_files
    ]
    assert_same_rows(rows(labels.label_file_check(spark, mixed_dir)), expected)
    assert len({row[1] for row in expected}) == 6


def test_label_task_columns(spark, mixed_dir, label_files):
    roles = dict.fromkeys(IGNORED_COLUMNS, "ignored")
    roles.update(post_id="item_id", annotator="annotator")

    def count_non_blank(file, column_index):
        return sum(
            bool((cells[column_index] or "").strip()) for _, cells in file.records
        )

    expected = [
        (
            file.path,
            index + 1,
            name,
            roles.get(name, "task"),
            count_non_blank(file, index),
        )
        for file in label_files
        for index, name in enumerate(file.header)
    ]
    assert_same_rows(rows(labels.label_task_columns(spark, mixed_dir)), expected)


def test_label_files_are_appended_to_history(spark, mixed_dir, label_files):
    _, history = run_sql("FROM label_history", mixed_dir)
    new_events = [
        event for file in label_files for event in get_expected_events(file, CLOCK)
    ]
    assert_same_rows(
        rows(labels.gold_load_label_files(spark, mixed_dir)), history + new_events
    )


def test_single_annotator_load_treats_non_id_columns_as_tasks(
    spark, mixed_dir, label_files
):
    single_annotator_files = [
        file for file in label_files if "annotator" not in file.header
    ]
    expected = [
        event
        for f in single_annotator_files
        for event in get_expected_events(f, CLOCK, ["post_id"], "v1_single")
    ]
    assert_same_rows(
        rows(labels.gold_load_single_annotator(spark, mixed_dir)), expected
    )


def test_streamed_label_files_use_arrival_time_as_run_time(
    spark, mixed_dir, label_files
):
    expected = [
        event
        for file in label_files
        for event in get_expected_events(file, file.received_at)
    ]
    assert_same_rows(rows(streams.stream_label_events(spark, mixed_dir)), expected)
