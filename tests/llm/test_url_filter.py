import random
import re
from collections import Counter
from itertools import combinations
from urllib.parse import urlsplit

import pytest

from postlake.llm.jobs import URL_RULES
from postlake.llm.url_filter import classify_urls, create_listed_rules, mine_rules
from tests.llm.corpora import (
    collect_conflicting_values,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, frame, rows

LABELLED_URLS_SCHEMA = "url string, verdict string"


def generate_labelled_urls(seed, n):
    """Yield labelled URLs: blocked if the host has "free" and the path "win", with 2% noise."""
    rng = random.Random(seed)
    for _ in range(n):
        site = rng.choice(["free", "shop", "news"])
        page = rng.choice(["win", "cart", "faq"])
        should_block = (site, page) == ("free", "win")
        url = f"https://{site}.{rng.choice(['test', 'example'])}/{page}/{rng.randrange(10**6)}"
        yield url, "block" if should_block != (rng.random() < 0.02) else "allow"


def mine_rules_brute_force(examples, min_count, min_confidence):
    itemset_counts, rule_counts = Counter(), Counter()
    for url, verdict in examples:
        parts = zip(["host", "path"], urlsplit(url)[1:])
        tokens = sorted(
            {f"{part}:{w}" for part, text in parts for w in re.findall(r"\w+", text)}
        )
        itemsets = [
            itemset
            for n in range(len(tokens))
            for itemset in combinations(tokens, n + 1)
        ]
        itemset_counts.update(itemsets)
        rule_counts.update((itemset, verdict) for itemset in itemsets)
    confidences = {
        rule: n / itemset_counts[rule[0]]
        for rule, n in rule_counts.items()
        if n >= min_count
    }
    for (tokens, verdict), confidence in confidences.items():
        subset_confidences = (
            c
            for (t, v), c in confidences.items()
            if v == verdict and set(t) < set(tokens)
        )
        if confidence >= min_confidence and confidence > max(
            subset_confidences, default=0
        ):
            yield list(tokens), verdict, rule_counts[tokens, verdict], confidence


def test_mined_rules_match_brute_force_and_classify_unseen_urls(spark, either_join):
    examples = list(generate_labelled_urls(0, 1500))
    mined_rules = mine_rules(
        frame(
            spark,
            [*examples, (None, "block"), ("http://a/", None)],
            LABELLED_URLS_SCHEMA,
        )
    )
    assert_same_rows(
        rows(mined_rules.drop("key")), list(mine_rules_brute_force(examples, 10, 0.8))
    )

    holdout = frame(
        spark, list(generate_labelled_urls(1, 600)), "url string, label string"
    )
    confusion_matrix = Counter(
        rows(
            classify_urls(holdout, create_listed_rules(spark, []), mined_rules),
            "label",
            "verdict",
        )
    )
    assert confusion_matrix["block", "block"] > 50
    assert confusion_matrix["block", "allow"] + confusion_matrix["allow", "block"] < 24


@pytest.mark.parametrize("basket_tokens", [2, 6])
def test_mines_rules_from_distant_tokens_in_long_urls(spark, basket_tokens):
    rng, examples = random.Random(2), []
    for _ in range(400):
        segments = ["win", "en", "shop", "free", "page", "list", "cash"]
        path = [segment for segment in segments if rng.random() < 0.7]
        verdict = "block" if {"win", "free", "cash"} <= set(path) else "allow"
        examples.append((f"http://x.test/{'/'.join(path)}", verdict))
    mined_rules = mine_rules(
        frame(spark, examples, LABELLED_URLS_SCHEMA), basket_tokens=basket_tokens
    )
    assert (["path:cash", "path:free", "path:win"], "block") in rows(
        mined_rules, "tokens", "verdict"
    )
    assert_same_rows(
        rows(mined_rules.drop("key")), list(mine_rules_brute_force(examples, 10, 0.8))
    )


def test_mines_frequent_url_with_hundreds_of_tokens_in_bounded_time(spark):
    long_url = "http://x.test/" + generate_prose(0, 300).replace(" ", "/")
    examples = [(long_url, "block")] * 30 + [("http://x.test/home", "allow")] * 30
    examples += [(long_url, "allow")] * 2
    mined_rules = mine_rules(
        frame(spark, examples, LABELLED_URLS_SCHEMA), basket_tokens=6
    )
    pages = frame(
        spark, [("http://x.test/" + long_url.rpartition("/")[2],)], "url string"
    )
    assert rows(
        classify_urls(pages, create_listed_rules(spark, []), mined_rules), "verdict"
    ) == [("block",)]


def test_rules_distinguish_urls_that_differ_only_in_digits(spark):
    blocked = ["888.test", "site1.test", "10.0.1.2", "[2001:db8::1:2]", "x.test/18"]
    allowed = ["163.test", "site2.test", "10.0.2.1", "[2001:db8::2:1]", "x.test/12"]
    labels = dict.fromkeys(blocked, "block") | dict.fromkeys(allowed, "allow")
    urls = [
        (f"http://{site}/{1000 + n}", labels[site])
        for n, site in enumerate([*labels] * 13)
    ]
    mined_rules = mine_rules(frame(spark, urls[len(labels) :], LABELLED_URLS_SCHEMA))
    holdout = frame(spark, urls[: len(labels)], LABELLED_URLS_SCHEMA).select("url")
    result = classify_urls(holdout, create_listed_rules(spark, []), mined_rules)
    assert_same_rows(rows(result, "url", "verdict"), urls[: len(labels)])


def test_longest_matching_listed_rule_takes_precedence(spark):
    expected = [
        (
            "http://WWW.Example.ORG/es/1?q#f",
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/12",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/en/21", "example.org", "/en/21", "org/", "allow"),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://example.org?x=/es/", "example.org", "", None, "allow"),
        ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
        ("a://com/de/\n://b", "com", "/de/\n://b", "com/de/", "block"),
        ("://É.com/fr/", "É.com", "/fr/", "com/fr/", "allow"),
        ("://É.com/fr/", "É.com", "/fr/", "com/fr/", "allow"),
        ("example.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    urls = frame(spark, [row[:1] for row in expected], "url string")
    pages = with_conflicting_columns(urls, "host", "listed", "token")
    rules = create_listed_rules(spark, URL_RULES), mine_rules(
        frame(spark, [], LABELLED_URLS_SCHEMA)
    )
    result = classify_urls(pages, *rules)
    assert_same_rows(rows(result, "url", "host", "path", "rule", "verdict"), expected)
    assert collect_conflicting_values(result, "listed", "token") == {"mine"}
    assert rows(classify_urls(pages.limit(0), *rules)) == []
