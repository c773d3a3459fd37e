import math
import random
import sys
from collections import Counter
from fractions import Fraction
from itertools import accumulate, batched, combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from postlake.llm.bpe import Codec
from postlake.llm.merges import BpeMerger
from postlake.llm.packing import fill_batches, find_optimal_buckets, plan_batches
from postlake.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncated_totals,
)
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_as_dict, frame, rows

CORPUS = (
    [(n, generate_prose(n, n * n % 97)) for n in range(90)]
    + EDGE_CASE_DOCS
    + [(100, generate_prose(1, 5000))]
)


def apply_bpe_merges(data, ranks):
    parts = [bytes([byte]) for byte in data]
    while candidates := [
        (ranks[a + b], i)
        for i, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in ranks
    ]:
        _, i = min(candidates)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return tuple(parts)


@given(
    st.lists(
        st.text("ab", min_size=2, max_size=5).map(str.encode), unique=True, max_size=25
    ),
    st.lists(
        st.text("ab", min_size=1, max_size=30).map(str.encode), min_size=3, max_size=3
    ),
)
def test_codec_join_is_associative_and_matches_reference_bpe_for_any_ranks(
    merges, parts
):
    ranks = {token: rank for rank, token in enumerate([b"a", b"b", *merges])}
    codec = Codec(ranks)
    data = np.frombuffer(b"".join(parts), np.uint8)
    expected = [ranks[token] for token in apply_bpe_merges(b"".join(parts), ranks)]
    end1, end2, end3 = accumulate(map(len, parts))
    for join_order in (
        [(0, end1, end2), (0, end2, end3)],
        [(end1, end2, end3), (0, end1, end3)],
    ):
        marks = codec.reduce(pa.array(parts))
        for boundaries in join_order:
            marks = codec.join(data, marks, np.array([boundaries]).T)
        assert marks[marks >= 0].tolist() == expected


@given(
    st.lists(
        st.text("ab", min_size=2, max_size=5).map(str.encode), unique=True, max_size=25
    ),
    st.lists(st.text("ab", min_size=1, max_size=12).map(str.encode), max_size=6),
)
def test_merger_matches_reference_bpe_on_mixed_length_windows(merges, parts):
    ranks = {token: rank for rank, token in enumerate([b"a", b"b", *merges])}
    windows = [(part * 60)[:size] for part in parts for size in (len(part), 60, 48)]
    marks = BpeMerger(ranks).marks(pa.array(windows, pa.binary()))
    expected = [
        ranks[token] for window in windows for token in apply_bpe_merges(window, ranks)
    ]
    assert marks[marks >= 0].tolist() == expected


@pytest.fixture(scope="module")
def codec(tokenizer):
    return Codec(tokenizer.ranks)


def encode_locally(codec, texts):
    batches = codec.encode(pa.array(texts, pa.string()))
    return [ids for batch in batches for ids in batch.to_pylist()]


@given(st.lists(st.text("''  \n\xa0strevmldS1.é", max_size=12), max_size=30))
def test_whitespace_and_contraction_splitting_matches_tiktoken(
    codec, expected_ids, texts
):
    assert encode_locally(codec, texts) == list(map(expected_ids, texts))


def test_encoding_matches_tiktoken_across_unicode_code_points(codec, expected_ids):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x34000),
        *range(0xE0000, 0xE0200),
        sys.maxunicode,
    ]
    texts = [
        "".join(f"{chr(code)}'s {chr(code)}  " for code in batch)
        for batch in batched(code_points, 256)
    ]
    assert encode_locally(codec, texts) == list(map(expected_ids, texts))


def test_encode_matches_tiktoken_and_decode_restores_bytes(
    spark, tokenizer, expected_ids
):
    long_word = "".join(random.Random(0).choices("etaoinshr", k=30_000))
    edge_cases = [
        "it's  I'LL \n\n x\t",
        "<|endoftext|>",
        "a" * 20_001,
        " " * 999,
        "=" * 777,
        long_word,
    ]
    records = CORPUS + list(enumerate(edge_cases, 200))
    encoded = documents(spark, records).withColumn("ids", tokenizer.encode("text"))
    assert_same_rows(
        rows(encoded, "doc_id", "ids", tokenizer.decode("ids")),
        [
            (doc_id, expected_ids(text), (text or "").encode())
            for doc_id, text in records
        ],
    )


def test_decode_returns_empty_bytes_for_null_array_and_null_for_invalid_ids(
    spark, tokenizer
):
    df = frame(
        spark,
        [(1, None), (2, [64, None]), (3, [-1]), (4, [64])],
        "n int, ids array<int>",
    )
    assert collect_as_dict(df, "n", tokenizer.decode("ids")) == {
        1: b"",
        2: None,
        3: None,
        4: b"a",
    }


def test_histogram_gives_exact_totals_quantiles_and_truncation_counts(
    spark, tokenizer, expected_ids
):
    lengths = sorted(len(expected_ids(text)) for _, text in CORPUS)
    docs = with_conflicting_columns(documents(spark, CORPUS), "n_tokens", "block")
    histogram = length_histogram(docs, tokenizer)

    def count_retained(limit):
        return sum(min(n, limit) for n in lengths)

    assert rows(
        histogram, "n_tokens", "n_docs", "truncated_tokens", "total_tokens"
    ) == [
        (n, count, count_retained(n), sum(lengths))
        for n, count in sorted(Counter(lengths).items())
    ]
    limits = [*range(300), 4096, lengths[-1], 10**6]
    assert rows(truncated_totals(histogram, limits)) == [
        (
            n,
            count_retained(n),
            sum(lengths) - count_retained(n),
            sum(length > n for length in lengths),
        )
        for n in limits
    ]
    probabilities = [Fraction(n, 100) for n in range(101)]
    assert rows(length_quantiles(histogram, probabilities)) == [
        (float(p), lengths[max(math.ceil(p * len(lengths)), 1) - 1])
        for p in probabilities
    ]


@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 50), max_size=11),
    st.integers(1, 5),
)
def test_optimal_buckets_minimize_padding(histogram, n_buckets):
    def count_padded_tokens(buckets):
        padded_lengths = {
            n: min((b for b in buckets if b >= n), default=math.inf) for n in histogram
        }
        return sum(
            padded_lengths[length] * count for length, count in histogram.items()
        )

    result = find_optimal_buckets(histogram, n_buckets)
    candidates = combinations(histogram, min(n_buckets, len(histogram)))
    assert len(result) <= n_buckets and count_padded_tokens(result) == min(
        map(count_padded_tokens, candidates)
    )


def test_batches_fill_token_budget_and_contain_each_token_once(
    spark, tokenizer, expected_ids
):
    docs = with_conflicting_columns(documents(spark, CORPUS), "doc", "n", "slot")
    plan = plan_batches(docs, tokenizer, context=128, n_buckets=4, batch_tokens=512)
    batches = collect_as_dict(
        fill_batches(plan, docs, tokenizer, pad_id=-1), "batch_id", "input_ids"
    )

    shapes = [(len(batch), *{len(row) for row in batch}) for batch in batches.values()]
    assert (
        list(batches) == list(range(len(batches)))
        and len({seq_len for _, seq_len in shapes}) == 4
    )
    assert all(batch_size * seq_len <= 512 for batch_size, seq_len in shapes)
    assert sum(batch_size < 512 // seq_len for batch_size, seq_len in shapes) <= 4
    packed = [[n for n in row if n >= 0] for batch in batches.values() for row in batch]
    encoded = [expected_ids(text) for _, text in CORPUS]
    assert sorted(packed) == sorted(
        ids[i : i + 128] for ids in encoded for i in range(0, len(ids), 128)
    )
    assert rows(plan.filter("batch_id IS NULL"), "doc_id") == [
        (None,),
        (0,),
        (9001,),
        (9002,),
    ]
    assert rows(plan_batches(docs.repartition(7), tokenizer, 128, 4, 512)) == rows(plan)


@pytest.mark.parametrize("operator", [length_histogram, plan_batches])
def test_empty_input_returns_no_rows(spark, tokenizer, operator):
    assert rows(operator(documents(spark, []), tokenizer)) == []
