import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from postlake.llm.substrings import remove_repeated_strings
from postlake.llm.suffix_sort import build_suffix_array
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    collect_conflicting_values,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_as_dict, rows


def dedupe_substrings_brute_force(records, length):
    """Yield ``(doc_id, removed_spans, kept_bytes)`` by counting all ``length``-byte substrings."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in records]
    counts = Counter(
        t[i : i + length] for _, t in texts for i in range(len(t) - length + 1)
    )
    for doc_id, text in texts:
        dup_mask = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                dup_mask[i : i + length] = True
        runs = [
            list(run)
            for is_dup, run in groupby(range(len(text)), dup_mask.__getitem__)
            if is_dup
        ]
        kept_bytes = np.frombuffer(text, np.uint8)[~dup_mask].tobytes()
        yield doc_id, [(run[0], run[-1] + 1) for run in runs], kept_bytes


def assert_matches_brute_force(spark, records, length, **options):
    result = remove_repeated_strings(documents(spark, records), length, **options)
    result_rows = rows(result, "doc_id", "removed_spans", "kept_bytes")
    actual = [
        (n, [(s["start"], s["stop"]) for s in spans], kept_bytes)
        for n, spans, kept_bytes in result_rows
    ]
    assert_same_rows(actual, list(dedupe_substrings_brute_force(records, length)))


@given(
    st.lists(st.sampled_from([0, 1, 1, 1, 255]), min_size=1, max_size=200).map(bytes)
)
def test_suffix_array_sorts_all_suffixes(text):
    suffix_array = build_suffix_array(
        np.frombuffer(text, np.uint8), len(text) + 8
    ).tolist()
    padded = [text[i:].ljust(len(text), b"\0") for i in suffix_array]
    assert sorted(suffix_array) == list(range(len(text))) and padded == sorted(padded)


def test_multi_step_refinement_sorts_suffixes_to_requested_depth():
    text = bytes(random.Random(0).choices(b"ab", weights=[9, 1], k=100_000))
    prefixes = [
        text[i : i + 100]
        for i in build_suffix_array(np.frombuffer(text, np.uint8), 100)
    ]
    assert prefixes == sorted(prefixes)


@pytest.mark.parametrize(
    ("length", "bucket_bytes"), [(1, 1 << 20), (13, 1 << 20), (24, 40)]
)
def test_matches_brute_force_on_random_texts(spark, length, bucket_bytes):
    rng = random.Random(length)
    records = [(n, "".join(rng.choices("abé", [6, 2, 1], k=4 * n))) for n in range(50)]
    assert_matches_brute_force(
        spark, records + EDGE_CASE_DOCS, length, bucket_bytes=bucket_bytes
    )


def test_matches_brute_force_on_skewed_periodic_and_long_texts(spark):
    passage = generate_prose(0, 90)
    long_text = generate_prose(1, 30_000)
    records = [
        (n, f"{generate_prose(n, 60)} {passage} {generate_prose(-n - 500, 60)}")
        for n in range(10, 80)
    ]
    records += [
        (1, long_text),
        (2, long_text[65_300:65_700]),
        (3, long_text[1000:1399]),
    ]
    records += [
        (4, "a" * 400),
        (5, "b" * 401),
        (6, "xyz" * 30_000),
        (7, generate_prose(7, 20) * 5),
    ]
    assert_matches_brute_force(spark, records, 400, bucket_bytes=5000)


def test_drops_partial_utf8_characters_from_text_and_preserves_other_columns(spark):
    # "é" and "è" share their first UTF-8 byte, so the duplicate span ends mid-character.
    records = [
        (1, "one 0123456789é end"),
        (2, "two-0123456789è fin"),
        (3, None),
        (4, "alone"),
    ]
    docs = with_conflicting_columns(
        documents(spark, records), "doc", "spans", "source", "kept_bytes"
    )
    result = remove_repeated_strings(docs, 10)
    assert collect_as_dict(result, "doc_id", "text") == {
        1: "one  end",
        2: "two- fin",
        3: None,
        4: "alone",
    }
    assert collect_as_dict(result, "doc_id", "kept_bytes")[1] == b"one \xa9 end"
    assert collect_conflicting_values(result, "doc", "spans", "source") == {"mine"}


def test_empty_input_returns_no_rows(spark):
    assert rows(remove_repeated_strings(documents(spark, []))) == []
