import re

import pyarrow.parquet as pq
import pytest
from postlake.operators.encoders import TokenEncoder
from postlake.operators.matching import Corpus, prepare_queries
from postlake.plans.build import build
from postlake.plans.embed import upsert_vectors
from postlake.plans.warehouse import Warehouse
from postlake.schemas import INPUT_SCHEMAS
from tests.support import (
    CLOCK,
    frame,
    get_physical_plan,
    make_raw_post,
    raw_posts,
    rows,
)

POSTS = [
    ("d1", "Spark join", None, "[1,0]"),
    ("d2", "Spark", "and the join", "[0.6,0.8]"),
    ("d3", None, "spark join spark", "[0,1]"),
    ("d4", "spark spark", "soil help café 32gb", "[1,0]"),
    ("d5", None, "join spark join spark", None),
]


@pytest.fixture(scope="module")
def served(spark):
    warehouse = Warehouse(spark)
    posts = (
        make_raw_post(post_id, title=title, selftext=body)
        for post_id, title, body, _ in POSTS
    )
    build(warehouse, raw_posts(spark, *posts))
    vector_rows = [(post_id, vector, CLOCK) for post_id, _, _, vector in POSTS]
    upsert_vectors(
        warehouse,
        frame(spark, vector_rows, INPUT_SCHEMAS["post_vectors"]),
        dimensions=2,
    )
    return warehouse


@pytest.fixture(scope="module")
def encoder(spark):
    return TokenEncoder(
        frame(spark, [("spark", [2.0, 0.0])], INPUT_SCHEMAS["token_vectors"])
    )


def make_queries(spark, *texts):
    return frame(spark, list(enumerate(texts)), INPUT_SCHEMAS["search_queries"])


def test_scan_matching_analyses_each_post_once_without_shuffle(spark, served):
    matches_df = Corpus(served.silver.table("posts")).matches(
        prepare_queries(make_queries(spark, "soil"))
    )
    assert get_physical_plan(matches_df).count("ArrowEvalPython") == 1
    assert "hashpartitioning" not in get_physical_plan(matches_df)
