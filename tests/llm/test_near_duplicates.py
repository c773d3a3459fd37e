import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from postlake.llm.bag_minhash import compute_signatures
from postlake.llm.components import find_component_roots
from postlake.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from postlake.llm.workspace import Workspace
from tests.event_log import logged
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    collect_conflicting_values,
    documents,
    make_near_duplicate,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_as_dict, frame, rows


def weighted_jaccard(left, right):
    return (left & right).total() / (left | right).total()


def cluster_duplicates_brute_force(records):
    bags, clusters = {}, {doc_id: {doc_id} for doc_id, _ in records}
    for doc_id, text in records:
        words = text.lower().split()
        bags[doc_id] = Counter(
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
        )
    for left, right in combinations(bags, 2):
        if weighted_jaccard(bags[left], bags[right]) >= 0.8:
            clusters |= dict.fromkeys(
                merged := clusters[left] | clusters[right], merged
            )
    return {doc_id: min(members) for doc_id, members in clusters.items()}


def sign(bags, signature_length):
    entries = [
        (bag_id, *entry) for bag_id, bag in enumerate(bags) for entry in bag.items()
    ]
    bag_ids, elements, weights = map(np.array, zip(*entries))
    return compute_signatures(
        bag_ids, elements.astype(np.uint64), weights, len(bags), signature_length
    )


@pytest.mark.parametrize(
    ("left", "right"),
    [
        ({1: 1}, {1: 3}),
        ({1: 5, 2: 1, 3: 7}, {1: 6, 2: 9, 4: 2}),
        ({1: 1_000_000, 2: 1}, {1: 700_001, 3: 40}),
        (dict.fromkeys(range(900), 1), dict.fromkeys(range(100, 1000), 1)),
        ({1: 2}, {2: 2}),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(left, right):
    left_signature, right_signature = sign([left, right], 20_000)
    expected = weighted_jaccard(Counter(left), Counter(right))
    assert (left_signature == right_signature).mean() == pytest.approx(
        expected, abs=0.012
    )


def test_signature_is_independent_of_other_bags_in_batch():
    bag = {7: 3, 8: 1}
    assert (
        sign([bag], 160)[0] == sign([dict.fromkeys(range(5000), 2), bag], 160)[1]
    ).all()


def test_finds_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(60), 60)
    edges = [*pairwise(path), *((999, leaf) for leaf in range(100, 200)), (500, 500)]
    with Workspace(spark, "test") as workspace:
        roots = collect_as_dict(
            find_component_roots(workspace, frame(spark, edges, "a long, b long")),
            "node",
            "root",
        )
    assert roots == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 200), 999], 100
    )


@pytest.mark.parametrize("tile_items", [500_000, 3000, 1000])
def test_clusters_match_brute_force(spark, tile_items):
    rng = random.Random(4)
    texts = [generate_prose(0, 200)]
    for n in range(70):
        original = rng.choice(texts)
        texts.append(
            make_near_duplicate(
                original, rng.sample(range(200), rng.randint(1, 7)), str(n)
            )
        )
    texts += [
        f"{generate_prose(1, 100)} {generate_prose(100 + n, rng.randint(5, 40))}"
        for n in range(50)
    ]
    texts += [
        generate_prose(2, 104),
        generate_prose(2, 84),
        generate_prose(3, 104),
        generate_prose(3, 83),
        generate_prose(0, 200).upper(),
    ]
    texts += [
        " ".join([generate_prose(4, 10)] * repeats) for repeats in (3, 10, 11)
    ] + ["hi there"] * 30
    records = list(enumerate(rng.sample(texts, len(texts))))
    result = near_duplicate_classes(
        documents(spark, records), SimilarityConfig(tile_items=tile_items)
    )
    expected = cluster_duplicates_brute_force(records)
    assert 10 < len(set(expected.values())) < 100
    sizes = Counter(expected.values())
    assert rows(result, "doc_id", "class_id", "class_size", "is_first") == [
        (doc_id, root_id, sizes[root_id], doc_id == root_id)
        for doc_id, root_id in expected.items()
    ]


def test_large_clusters_sharing_buckets_avoid_all_pairs_comparison(spark, tmp_path):
    templates = [
        f"{generate_prose(0, 150)} {generate_prose(seed, 40)}" for seed in (1, 2)
    ]
    records = [(n, f"{templates[n % 2]} copy{n}") for n in range(2000)]
    with logged(spark, tmp_path / "events") as event_log:
        result = near_duplicate_classes(
            documents(spark, records), SimilarityConfig(tile_items=4000)
        )
        assert collect_as_dict(result, "doc_id", "class_id") == {
            n: n % 2 for n in range(2000)
        }
    assert any("only_root" in node["simpleString"] for node in event_log.nodes())
    assert "FlatMapGroupsInArrow" not in event_log.operators()


def test_keeps_one_row_per_cluster_with_edge_cases_and_long_docs(spark):
    long_text = generate_prose(5, 100_000)
    records = [
        *EDGE_CASE_DOCS,
        (2, make_near_duplicate(long_text, {5, 99_000})),
        (1, long_text),
    ]
    deduped = drop_near_duplicates(
        with_conflicting_columns(documents(spark, records), "doc", "first")
    )
    assert_same_rows(
        rows(deduped, "doc_id", "text"), [records[n] for n in (0, 3, 5, 6, 7, -1)]
    )
    assert collect_conflicting_values(deduped, "doc", "first") == {"mine"}


def test_empty_input_returns_no_rows(spark):
    assert rows(near_duplicate_classes(documents(spark, []))) == []
