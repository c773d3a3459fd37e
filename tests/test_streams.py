"""Tests for stream recovery, including a crash after a batch is committed but before Spark checkpoints it."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from postlake.schemas import RAW_POSTS_SCHEMA
from postlake.sources.store import Transaction
from postlake.sources.uploads import watch_uploads
from postlake.streaming.posts import maintain_activity_counts, ingest_files
from tests.support import MAY, make_raw_post, raw_posts, rows


def simulate_crash(start_query, monkeypatch, after_commit):
    original_commit = Transaction.commit

    def failing_commit(txn):
        if after_commit:
            original_commit(txn)
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="the test"
    ):
        patch.setattr(Transaction, "commit", failing_commit)
        start_query().awaitTermination()


@pytest.mark.parametrize("after_commit", [False, True])
def test_file_stream_ingests_exactly_once_after_crash(
    spark, warehouse, tmp_path, monkeypatch, after_commit
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def start_query():
        return ingest_files(warehouse, watch_uploads(spark, input_dir))

    (input_dir / "first.csv").write_text("id\na\na\n")
    (input_dir / "notes.txt").write_text("not a sheet")
    simulate_crash(start_query, monkeypatch, after_commit)
    (input_dir / "second.csv").write_text("Post ID\nb\n")
    start_query().awaitTermination()
    assert rows(warehouse.bronze.table("posts"), "post_id") == [("a",), ("a",), ("b",)]
    assert rows(warehouse.bronze.table("refused_files"), "status") == [("unsupported",)]


def test_stateful_counts_are_correct_after_batch_replay(
    spark, warehouse, tmp_path, monkeypatch
):
    input_dir = str(tmp_path / "inbox")

    def append_posts(*posts):
        raw_posts(spark, *posts).write.mode("append").parquet(input_dir)

    def start_query():
        return maintain_activity_counts(
            warehouse, spark.readStream.schema(RAW_POSTS_SCHEMA).parquet(input_dir)
        )

    append_posts(
        make_raw_post("a", created_utc="2024-01-01"),
        make_raw_post("z", created_utc="2096-01-01"),
    )
    simulate_crash(start_query, monkeypatch, after_commit=True)
    append_posts(
        *(
            make_raw_post(post_id, created_utc="2024-01-01", ingested_at=MAY)
            for post_id in "ab"
        )
    )
    start_query().awaitTermination()
    assert rows(warehouse.store("activity").table("daily_counts")) == [
        (None, date(2024, 1, 1), 3, 2, 2),
        (None, date(2096, 1, 1), 1, 1, 0),
    ]
