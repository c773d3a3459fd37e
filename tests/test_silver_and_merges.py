from datetime import datetime

import pytest

from postlake.functions.cells import utc_timestamp_literal
from postlake.operators.bronze import parse_raw_posts
from postlake.operators.encoders import TokenEncoder
from postlake.operators.silver import to_silver_posts
from postlake.plans.merge import merge_serving, merge_silver
from tests.support import (
    CLOCK,
    MAY,
    frame,
    get_physical_plan,
    make_raw_post,
    raw_posts,
    rows,
)


def bronze(spark, *posts):
    return parse_raw_posts(raw_posts(spark, *posts), utc_timestamp_literal(CLOCK))


def test_silver_selects_latest_record_before_cleaning(spark):
    records = [
        ("a", "2024-01-01 10:00:00", "old", "kept?", "1"),
        ("a", "2024-01-02 10:00:00", "new", "\xa0[Removed] ", "2"),
        ("b", "not a date", "undated", "x", "3"),
        ("b", "2024-01-01", "  padded  ", "\t", "12.0"),
        ("c", "1700000000", " \u3000 ", "[deleted]", "lots"),
        ("d", "2024-01-03T00:00:00Z", "[deleted]", "was [removed] today", "3000000000"),
        ("e", "2024-01-04", "low", "z", "9"),
        ("e", "2024-01-04", "high", "z", "10"),
        (None, "2024-01-05", "no id", "z", "1"),
    ]
    posts = [
        make_raw_post(i, created_utc=c, title=t, selftext=b, score=s)
        for i, c, t, b, s in records
    ]
    silver_df = to_silver_posts(bronze(spark, *posts))
    assert rows(
        silver_df, "post_id", "created_utc", "title_clean", "text_clean", "score"
    ) == [
        ("a", datetime(2024, 1, 2, 10), "new", None, 2),
        ("b", datetime(2024, 1, 1), "  padded  ", "\t", 12),
        ("c", None, None, None, None),
        ("d", datetime(2024, 1, 3), "[deleted]", "was [removed] today", None),
        ("e", datetime(2024, 1, 4), "high", "z", 10),
    ]
    assert "partial_max" in get_physical_plan(silver_df)
    assert get_physical_plan(silver_df).count("Exchange") == 1


def test_merge_compares_raw_values_and_is_idempotent(spark, warehouse, either_join):
    def merge(*posts):
        with warehouse.silver.draft() as txn:
            return rows(merge_silver(txn, bronze(spark, *posts)))

    merge(
        make_raw_post("a", selftext="[removed]"),
        make_raw_post("b", selftext="[removed]"),
    )
    bodies = {"a": "Sorts first", "b": "sorts last", "c": None}
    incoming_posts = [
        make_raw_post(post_id, selftext=body) for post_id, body in bodies.items()
    ]
    assert merge(*incoming_posts) == [("b", "updated"), ("c", "inserted")]
    assert merge(*incoming_posts) == []
    stored_rows = rows(warehouse.silver.table("posts"), "post_id", "text_clean")
    assert stored_rows == [("a", None), ("b", "sorts last"), ("c", None)]


def test_post_update_removes_stale_postings_and_vectors(spark, warehouse):
    token_vectors_df = frame(
        spark, [("soil", [1.0, 0.0])], "token string, weights array<float>"
    )
    encoder = TokenEncoder(token_vectors_df)
    initial_posts = make_raw_post("deleted", selftext="soil"), make_raw_post(
        "rescored", selftext="soil"
    )
    with warehouse.serving.draft() as txn:
        merge_serving(txn, bronze(spark, *initial_posts), encoder)
    updated_posts = (
        make_raw_post("deleted", selftext="[deleted]", ingested_at=MAY),
        make_raw_post("rescored", selftext="soil", score="5", ingested_at=MAY),
    )
    with warehouse.serving.draft() as txn:
        assert rows(merge_serving(txn, bronze(spark, *updated_posts))) == [
            ("deleted", "changed")
        ]
    assert rows(txn.table("postings"), "lexeme", "post_id") == [("soil", "rescored")]
    assert rows(txn.table("vectors"), "post_id") == [("rescored",)]
    assert rows(txn.table("posts"), "score", "n_tokens") == [(None, 0), (5, 1)]
