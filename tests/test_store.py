import random
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark import TaskContext
from pyspark.errors import PySparkException

from postlake.scaling import checkpoint_and_measure
from postlake.session import setting
from postlake.sources import store as store_module
from postlake.sources.store import (
    BUCKET_ROWS_SETTING,
    BucketSpec,
    MissingTableError,
    Store,
)
from tests.event_log import logged
from tests.support import frame, rows

KEY_VALUE_SCHEMA = "key string, value int"


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


def pairs(spark, *records):
    return frame(spark, records, KEY_VALUE_SCHEMA).coalesce(1)


def test_missing_table_raises_unless_schema_is_provided(store):
    with pytest.raises(MissingTableError):
        store.table("pairs")
    assert rows(store.table("pairs", KEY_VALUE_SCHEMA)) == []
    assert store.snapshot().count("pairs") == 0


def test_failed_write_commits_nothing_and_needs_no_cleanup(spark, store):
    store.save("pairs", pairs(spark, ("a", 1)))
    failing_df = spark.range(8).selectExpr("IF(id = 7, raise_error('lost'), id) AS id")
    with pytest.raises((PySparkException, Py4JJavaError)), store.draft() as txn:
        txn.replace("pairs", pairs(spark, ("b", 2)))
        txn.replace("other", failing_df)
    assert rows(store.table("pairs")) == [("a", 1)]
    assert not store.snapshot().has("other")
    assert rows(store.save("pairs", pairs(spark, ("c", 3)))) == [("c", 3)]


def test_task_retries_do_not_double_count_rows(spark, store):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost for the test")

    flaky_df = spark.range(30_000, numPartitions=2).mapInArrow(
        fail_first_attempt, "id bigint"
    )
    with store.draft() as txn:
        assert txn.append("numbers", flaky_df) == 30_000
    assert store.table("numbers").count() == 30_000
    assert checkpoint_and_measure(flaky_df).rows == 30_000


def test_overwrite_preserves_reader_snapshot_and_old_data_folders(spark, store):
    original_df = store.save("pairs", pairs(spark, ("a", 1)))
    store.save("pairs", original_df.selectExpr("key", "value + 1 AS value"))
    assert (rows(original_df), rows(store.table("pairs"))) == ([("a", 1)], [("a", 2)])
    data_folders = set(map(str, Path(store.path, "data").iterdir()))
    assert len(data_folders) == 2
    assert store.snapshot().folders() < data_folders


def test_concurrent_commit_is_rejected(store):
    first_txn = store.draft()
    second_txn = store.draft()
    first_txn.commit()
    with pytest.raises(FileExistsError):
        second_txn.commit()


def test_upserts_and_deletes_match_reference_dict_across_compactions(
    spark, store, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_PARTS", 3)
    rng = random.Random(0)
    expected = {f"k{n}": -1 for n in range(30)}
    store.save("pairs", pairs(spark, *expected.items()))
    for step in range(7):
        delete_key, *upsert_keys = rng.sample([None, "new", "k0", "k1", "k2", "k3"], 3)
        keys_df = (
            pairs(spark, *((key, 0) for key in [delete_key, *upsert_keys]))
            if step % 2
            else None
        )
        updates_df = pairs(spark, *((key, step) for key in upsert_keys))
        with store.draft() as txn, setting(spark, {BUCKET_ROWS_SETTING: "2"}):
            txn.upsert("pairs", updates_df, ["key"], keys_df, BucketSpec("key", step))
        expected.update(dict.fromkeys(upsert_keys, step))
        if keys_df is not None:
            expected.pop(delete_key, None)
        actual = rows(store.table("pairs"))
        assert (dict(actual), len(actual)) == (expected, len(expected))
        lookup_keys = ["k0", "k1", "k29", "new"]
        result_df = store.snapshot().lookup(
            "pairs", checkpoint_and_measure(pairs(spark, *zip(lookup_keys))), "key"
        )
        assert rows(result_df) == [
            (key, expected[key]) for key in lookup_keys if key in expected
        ]
    assert store.snapshot().count("pairs") == len(expected)
    assert len(store.snapshot().folders()) <= 5


def test_appends_preserve_duplicates_across_compactions(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_PARTS", 2)
    with store.draft() as txn:
        for _ in range(4):
            txn.append("pairs", pairs(spark, ("a", 1)).select("value", "key"))
    assert rows(store.table("pairs"), "key", "value") == [("a", 1)] * 4
    assert store.snapshot().count("pairs") == 4


def test_merge_on_read_shuffles_only_keys_of_latest_upsert(spark, store, tmp_path):
    store.save("pairs", pairs(spark, ("k0", -1), ("old", -1)))
    updates = [(f"k{n}", n) for n in range(500)]
    with store.draft() as txn:
        txn.upsert("pairs", pairs(spark, *updates), ["key"])
    no_auto_broadcast = setting(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    with no_auto_broadcast, logged(spark, tmp_path / "events") as metrics:
        assert rows(store.table("pairs")) == sorted([*updates, ("old", -1)])
    assert metrics.all_rows_shuffled() <= len(updates) + 2
