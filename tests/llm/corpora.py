"""Small test corpora. All texts, URLs and labels in these tests are synthetic."""

import random

from tests.support import frame

DOCS_SCHEMA = "doc_id long, text string"

# Null, empty and whitespace-only texts, null IDs, an ID shared by two texts, and a duplicate row.
EDGE_CASE_DOCS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\n"),
    (None, "a text whose row has no id at all"),
    (None, None),
    (9004, "the first of two texts under one id"),
    (9004, "und ein zweiter mit Größe, 漢字 und 🙂"),
    (9005, "this very row is in the table twice"),
    (9005, "this very row is in the table twice"),
]


def generate_prose(seed, n_words):
    """Generate sentences of random words. Texts from different seeds share no phrases."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("aeioubdgklmnprst", k=rng.randint(3, 8)))
        for _ in range(n_words)
    ]
    return " ".join(word + "." * (i % 12 == 11) for i, word in enumerate(words))


def make_near_duplicate(text, positions, suffix="x"):
    """Return ``text`` with ``suffix`` appended to the words at the given positions."""
    return " ".join(
        word + suffix * (i in positions) for i, word in enumerate(text.split(" "))
    )


def documents(spark, records, partitions=3):
    return frame(spark, records, DOCS_SCHEMA).repartition(partitions)


def with_conflicting_columns(df, *names):
    """Add columns that collide with an operator's internal names, plus one with a dotted name."""
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in (*names, "a.b")))


def collect_conflicting_values(df, *names):
    columns = (f"`{name}`" for name in (*names, "a.b"))
    return {value for row in df.select(*columns).collect() for value in row}
