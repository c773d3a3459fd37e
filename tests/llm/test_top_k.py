import math
from operator import mul

import numpy as np
import pyarrow as pa
import pytest

from postlake.llm import top_k
from postlake.llm.top_k import exact_top_k, search_block, segment_statistics
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_same_rows, frame, rows


def top_k_brute_force(queries, candidates, k):
    for query_id, query in queries:
        scored = [(-sum(map(mul, query, v)), n) for n, v in candidates if n != query_id]
        for rank, (neg_score, vec_id) in enumerate(sorted(scored)[:k], 1):
            yield query_id, rank, vec_id, -neg_score


def test_smaller_segments_give_tighter_distance_lower_bounds():
    vectors = np.random.default_rng(0).normal(size=(200, 32))
    levels = [
        segment_statistics(vectors, segment_size) for segment_size in (32, 8, 2)
    ] + [vectors]
    distances = [np.linalg.norm(level[1:] - level[0], axis=1) for level in levels]
    assert (np.diff(distances, axis=0) >= -1e-12).all()


def test_bounds_prune_most_candidates_before_exact_scoring():
    random_walks = np.random.default_rng(1).normal(size=(4000, 64)).cumsum(axis=1)
    unit_vectors = random_walks / np.linalg.norm(random_walks, axis=1, keepdims=True)
    block = pa.table({"id": np.arange(4000), "vector": list(unit_vectors)})
    hits, n_scored = search_block(block.slice(0, 40), block, 5, exclude_self=True)
    assert len(hits) == 200 and n_scored < 0.05 * 40 * 4000


@pytest.mark.parametrize(("width", "block_rows"), [(3, 8192), (37, 50)])
def test_matches_brute_force_on_integer_vectors_with_ties(spark, width, block_rows):
    samples = np.random.default_rng(width).integers(-2, 3, (400, width)).tolist()
    records = [
        (n, samples[0] if n % 3 == 0 else vector) for n, vector in enumerate(samples)
    ]
    vectors = frame(spark, records, "vec_id long, embedding array<int>")
    result = exact_top_k(
        vectors.filter("vec_id % 4 = 0"), vectors, 5, block_rows=block_rows
    )
    assert rows(result) == list(top_k_brute_force(records[::4], records, 5))


def test_duplicate_rows_do_not_create_oversized_blocks(spark, monkeypatch):
    def search_with_size_limit(query_rows, candidate_rows, *args):
        if len(candidate_rows) > 50:
            raise MemoryError("the block is too large")
        return search_block(query_rows, candidate_rows, *args)

    monkeypatch.setattr(top_k, "search_block", search_with_size_limit)
    distinct = [(n, [n % 7, 3 - n % 5]) for n in range(40)]
    records = distinct + [distinct[6]] * 2000
    vectors = frame(spark, records, "vec_id long, embedding array<int>")
    result = exact_top_k(vectors, vectors, 3, block_rows=200)
    assert_same_rows(rows(result), list(top_k_brute_force(distinct, records, 3)))


def test_handles_edge_case_vectors_and_empty_inputs(spark):
    valid = [
        (1, [1.5, -2.0]),
        (2, [0.5]),
        (3, []),
        (4, [0.0, 1.0, 9.0]),
        (5, [1.0, 1.0]),
    ]
    invalid = [
        (6, None),
        (7, [None, 1.0]),
        (8, [math.nan]),
        (9, [-math.inf]),
        (None, [1.0]),
    ]
    df = frame(
        spark, valid + valid[-1:] + invalid, "vec_id long, embedding array<float>"
    )
    vectors = with_conflicting_columns(df, "id", "vector", "score")
    expected = top_k_brute_force(valid, valid + valid[-1:], 9)
    assert_same_rows(
        rows(exact_top_k(vectors, vectors, 9, block_rows=2)), list(expected)
    )
    assert rows(exact_top_k(vectors, vectors.limit(0))) == []
    assert rows(exact_top_k(vectors.limit(0), vectors)) == []


def test_large_scores_are_exact_and_saturate_on_overflow(spark):
    records = [
        (1, [2**40, 1]),
        (2, [2**40, 0]),
        (3, [2**22, 1]),
        (4, [2**22, 2]),
        (5, [-(2**40)]),
    ]
    vectors = frame(spark, records, "vec_id long, embedding array<long>")
    assert rows(
        exact_top_k(vectors.filter("vec_id = 1"), vectors), "rank", "vec_id", "score"
    ) == [
        (1, 2, 2**63 - 1),
        (2, 4, 2**62 + 2),
        (3, 3, 2**62 + 1),
        (4, 5, 1 - 2**63),
    ]
