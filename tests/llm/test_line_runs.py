import random
from os.path import commonprefix

import pytest

from postlake.llm.line_runs import remove_repeated_lines
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    collect_conflicting_values,
    documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, rows


def dedupe_line_runs_brute_force(records, min_lines, min_chars):
    """Remove repeated line runs by comparing each suffix of lines with every earlier suffix."""
    suffixes = []
    for doc_id, text in sorted(records):
        lines, removed = [line.strip() for line in text.split("\n")], set()
        for i in range(len(lines)):
            run = max(
                (commonprefix([lines[i:], s]) for s in suffixes), key=len, default=[]
            )
            if len(run) >= min_lines and sum(map(len, run)) >= min_chars:
                removed.update(range(i, i + len(run)))
            suffixes.append(lines[i:])
        yield doc_id, "\n".join(
            line for i, line in enumerate(text.split("\n")) if i not in removed
        )


@pytest.mark.parametrize(
    ("min_lines", "min_chars", "block_size"), [(1, 12, 65_536), (6, 0, 2), (70, 0, 50)]
)
def test_matches_brute_force_on_random_lines(spark, min_lines, min_chars, block_size):
    rng = random.Random(min_lines)

    def make_lines(n):
        return rng.choices(["a", "bb", " bb\r", "", "cccc"], k=n)

    passage = make_lines(90)
    texts = [
        make_lines(rng.randint(0, 25)) + [f"own {n}"] + make_lines(5) for n in range(20)
    ]
    texts += [
        passage,
        make_lines(3) + passage[5:75] + make_lines(9),
        passage[:69] + ["end"],
        ["a"] * 80,
    ]
    records = list(enumerate(map("\n".join, rng.sample(texts, len(texts)) + texts[:3])))
    result = remove_repeated_lines(
        documents(spark, records), min_lines, min_chars, block_size
    )
    assert rows(result, "doc_id", "text") == list(
        dedupe_line_runs_brute_force(records, min_lines, min_chars)
    )


def test_keeps_only_first_occurrence_of_common_footer(spark):
    footer = "Home\nAbout us\nPrivacy policy"
    records = [(n, f"Page {n}\n\nThanks\nStory {n}\n{footer}") for n in range(300)]
    docs = with_conflicting_columns(
        documents(spark, records + EDGE_CASE_DOCS), "doc", "line", "spans"
    )
    result = remove_repeated_lines(docs)
    deduped = [(n, f"Page {n}\nStory {n}") for n in range(1, 300)]
    assert_same_rows(
        rows(result, "doc_id", "text"), [records[0], *deduped, *EDGE_CASE_DOCS]
    )
    expected_runs = [{"start": 1, "stop": 3}, {"start": 4, "stop": 7}]
    assert rows(result.filter("doc_id = 7"), "removed_runs") == [(expected_runs,)]
    assert collect_conflicting_values(result, "doc", "line", "spans") == {"mine"}


def test_dedupes_isolated_short_lines_at_any_frequency_but_keeps_isolated_blank_lines(
    spark,
):
    bodies = [f"Page {n}\n\nStory {n}" for n in range(42)]
    footers = ["Advertisement"] * 40 + ["x"] * 2
    records = [(n, f"{bodies[n]}\n{footers[n]}") for n in range(42)]
    result = remove_repeated_lines(documents(spark, records))
    expected = [records[n] if n in (0, 40) else (n, bodies[n]) for n in range(42)]
    assert rows(result, "doc_id", "text") == expected


def test_dedupes_repeated_line_in_long_doc_and_orders_null_ids_last(spark):
    line = "the same line, again and again"
    records = [(None, line), (5, "\n".join([line] * 20_000))]
    result = remove_repeated_lines(documents(spark, records))
    assert rows(result, "doc_id", "text") == [(None, ""), (5, line)]


def test_empty_input_returns_no_rows(spark):
    assert rows(remove_repeated_lines(documents(spark, []))) == []
