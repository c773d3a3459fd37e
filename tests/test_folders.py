"""Every file in a real folder is loaded or refused. The files are made up for the tests."""

import pytest
from pyspark.sql import functions as F
from postlake.plans.build import load_bronze
from postlake.plans.warehouse import Warehouse
from postlake.session import setting
from postlake.sources.sheets import decode_sheets, get_sheet_metadata
from postlake.sources.uploads import (
    FILE_LIST_SCHEMA,
    read_listed_files,
    read_uploads,
    watch_uploads,
)
from postlake.streaming.posts import ingest_files
from tests.support import CLOCK, frame, rows

LOADABLE_FILES = [
    "a.csv",
    "export [1].csv",
    "export 1.csv",
    "_b %20#.csv",
    "_march/c.csv",
    ".d.csv",
]
REJECTED_FILES = [("_SUCCESS", "unsupported"), ("empty.csv", "unreadable")]


@pytest.fixture
def inbox(tmp_path):
    input_dir = tmp_path / "in {a,b} [1]*"
    (input_dir / "_march").mkdir(parents=True)
    for name in LOADABLE_FILES:
        (input_dir / name).write_text(f"post_id,body\n{name},words\n")
    for name, _ in REJECTED_FILES:
        (input_dir / name).touch()
    return input_dir


def collect_rejected_files(store):
    return rows(
        store.table("refused_files"), F.substring_index("path", "/", -1), "status"
    )


@pytest.mark.parametrize("name", ["export [1].csv", "_b %20#.csv", "_march/c.csv"])
def test_path_with_special_characters_reads_only_that_file(
    spark, inbox, warehouse, name
):
    load_bronze(warehouse, read_uploads(spark, inbox / name, split_above=5))
    assert rows(warehouse.bronze.table("posts"), "post_id") == [(name,)]


def test_file_stream_ingests_each_file_once_and_rejects_oversized_file(
    spark, inbox, warehouse
):
    def ingest_new_files():
        upload_stream = watch_uploads(spark, inbox)
        ingest_files(
            warehouse, upload_stream, aliases={"body": "selftext"}
        ).awaitTermination()

    (inbox / "huge.csv").write_text("post_id\n" + "x\n" * 100)
    with setting(spark, {"spark.sql.sources.binaryFile.maxLength": "100"}):
        ingest_new_files()
        (inbox / "later.csv").write_text("id,body\nlater,words\n")
        ingest_new_files()
    loaded_rows = rows(warehouse.bronze.table("posts"), "post_id", "selftext")
    assert loaded_rows == [
        (name, "words") for name in sorted([*LOADABLE_FILES, "later"])
    ]
    assert collect_rejected_files(warehouse.bronze) == [
        *REJECTED_FILES,
        ("huge.csv", "unreadable"),
    ]


def test_missing_file_is_marked_unreadable(spark, tmp_path):
    file_list_df = frame(
        spark, [(f"file:{tmp_path}/_gone.csv", CLOCK, 9)], FILE_LIST_SCHEMA
    )
    assert rows(
        get_sheet_metadata(decode_sheets(read_listed_files(file_list_df))), "problem"
    ) == [("unreadable",)]
