import re
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from postlake.scaling import (
    BROADCAST_LIMIT_SETTING,
    null_safe_join,
    checkpoint_and_measure,
    salted_join,
    top_k_per_group,
)
from postlake.session import setting
from postlake.sources.folders import ScratchFolder, get_shared_root
from tests.support import frame, get_physical_plan, rows

NO_BROADCAST_SETTINGS = {
    BROADCAST_LIMIT_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def facts(spark):
    """Return a skewed fact table in which every third row is assigned the hot key 0."""
    return spark.range(900).selectExpr(
        "id", "IF(id % 3 = 0, 0, id % 7) AS key", "id % 11 AS score"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, facts, how):
    lookup_df = frame(
        spark, [(0, "a"), (0, "b"), (2, "c"), (None, "d")], "key int, name string"
    )
    with setting(spark, NO_BROADCAST_SETTINGS):
        salted_df = checkpoint_and_measure(lookup_df).join_to(
            facts, "key", how, salt_by="id"
        )
        plan = get_physical_plan(salted_df)
        assert "Broadcast" not in plan
        assert re.search(r"SortMergeJoin \[key#\w+, _salt#", plan)
        assert rows(salted_df) == rows(facts.join(lookup_df, "key", how))


def test_salted_join_distributes_hot_key_across_partitions(spark, facts):
    with setting(
        spark, {**NO_BROADCAST_SETTINGS, "spark.sql.adaptive.enabled": "false"}
    ):
        joined_df = salted_join(
            facts, spark.range(7).toDF("key"), ["key"], "inner", salt_by="id"
        )
        key_partitions = rows(joined_df, "key", F.spark_partition_id())
    partition_counts = Counter(
        partition_id for key, partition_id in key_partitions if key == 0
    )
    assert max(partition_counts.values()) < 0.5 * partition_counts.total()


def test_broadcasts_only_when_measured_size_is_within_limit(spark, facts):
    wide_lookup = checkpoint_and_measure(
        spark.range(10).selectExpr("id AS key", "array(repeat('x', 1000)) AS texts")
    )
    with setting(spark, {**NO_BROADCAST_SETTINGS, BROADCAST_LIMIT_SETTING: "5000"}):
        assert "Broadcast" not in get_physical_plan(wide_lookup.join_to(facts, "key"))
        assert "BroadcastHashJoin" in get_physical_plan(
            wide_lookup.restrict(facts, "key")
        )


def test_restrict_inlines_small_key_set_with_special_characters(spark):
    # Synthetic keys that exercise escaping and SQL injection.
    special_keys = [
        "o'neil",
        "back\\",
        "${spark.master}",
        "') OR ('1' = '1",
        "a\nb",
        "",
        "🙂",
    ]
    df = frame(spark, [(key,) for key in (*special_keys, "other", None)], "key string")
    keys = checkpoint_and_measure(
        frame(spark, [(key,) for key in (*special_keys, None)], "key string")
    )
    filtered_df = keys.restrict(df, "key")
    assert "Join" not in get_physical_plan(filtered_df)
    assert rows(filtered_df) == [(key,) for key in sorted(special_keys)]


def test_top_k_limits_before_shuffle_or_falls_back_to_salting(spark, facts):
    unsalted_df = top_k_per_group(facts, ["key"], "score", "id", 5)
    assert "Partial" in get_physical_plan(unsalted_df)
    with setting(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "2"}):
        salted_df = top_k_per_group(facts, ["key"], "score", "id", 5)
        assert "xxhash64" in get_physical_plan(salted_df)
        assert rows(salted_df) == rows(unsalted_df)
    hot_key_rows = sorted(
        (-score, row_id) for row_id, key, score in rows(facts) if key == 0
    )
    expected = [
        (rank, row_id) for rank, (_, row_id) in enumerate(hot_key_rows[:5], start=1)
    ]
    assert rows(unsalted_df.filter("key = 0"), "rank", "id") == expected


def test_top_k_with_large_k_distributes_group_across_partitions(spark, facts):
    with setting(spark, {"spark.sql.adaptive.enabled": "false"}):
        ranked_df = top_k_per_group(facts, ["key"], "score", "id", 10**9)
        assert rows(ranked_df) == rows(
            top_k_per_group(facts, ["key"], "score", "id", 900)
        )
        assert len(set(rows(ranked_df.filter("key = 0"), F.spark_partition_id()))) > 1


def test_null_safe_join_matches_null_keys(spark):
    left_df = frame(spark, [(None, 1), ("a", 2)], "key string, x int")
    right_df = frame(spark, [(None, 3)], "key string, y int")
    assert rows(null_safe_join(left_df, right_df, ["key"], "left")) == [
        (None, 1, 3),
        ("a", 2, None),
    ]


def test_scratch_folder_is_created_under_shared_checkpoint_dir(spark):
    folder = ScratchFolder(spark, "trial")
    assert folder.exists()
    assert folder.path.startswith(
        spark.conf.get("spark.checkpoint.dir", get_shared_root(spark))
    )


def test_get_shared_root_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(sparkContext=context, conf={}))
