"""End-to-end job tests on small synthetic datasets with hand-computed expected results."""

from datetime import datetime

from postlake.jobs import hybrid, keywords
from tests.odd_tables import write_tables
from tests.support import JANUARY, MAY, make_raw_post, rows

VECTOR = str([1.0] + [0.0] * 31)


def day(day_of_month):
    return datetime(2024, 1, day_of_month)


def write_small_forum(folder, post_id="p1", **extra_tables):
    folder.mkdir()
    tables = {
        "raw_posts": [make_raw_post(post_id, title="garden soil")],
        "post_vectors": [(post_id, VECTOR, JANUARY)],
        "token_vectors": [("soil", [1.0] * 32)],
        "search_queries": [(1, "soil")],
        "search_requests": [(1, "soil", None, None, JANUARY)],
    }
    return write_tables(folder, tables | extra_tables)


def test_relevance_grades_for_deleted_query_are_ignored(spark, tmp_path):
    grades = [
        (query_id, "p1", "kim", 3, graded_at)
        for query_id in (1, 2)
        for graded_at in (JANUARY, MAY)
    ]
    input_dir = write_small_forum(tmp_path / "forum", relevance_grades=grades)
    ndcg_scores = rows(
        hybrid.search_quality_by_weight(spark, input_dir), "query_id", "ndcg"
    )
    assert ndcg_scores == [(1, 1.0)] * 11
    mean_ndcg_scores = rows(
        hybrid.learn_fusion_weight(spark, input_dir), "train_ndcg", "test_ndcg"
    )
    assert mean_ndcg_scores == [(1.0, 1.0)] * 11


def test_search_jobs_do_not_modify_existing_warehouse(spark, warehouse, tmp_path):
    hybrid.build_embed_search(
        spark, write_small_forum(tmp_path / "built"), warehouse.location
    )
    version = warehouse.serving.snapshot().version
    other_input_dir = write_small_forum(tmp_path / "other", "p2")
    for job in (
        hybrid.hybrid_search,
        hybrid.hybrid_search_one_query,
        hybrid.hybrid_search_requests,
        keywords.keyword_search,
    ):
        assert rows(job(spark, other_input_dir, warehouse.location), "post_id") == [
            ("p1",)
        ]
    assert warehouse.serving.snapshot().version == version
