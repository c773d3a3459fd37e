"""Quality filtering by weak supervision.

Each rule votes that a document is good or bad, or abstains. No labels are needed: how far a rule
can be trusted is learned from how it agrees with the others, and the votes are then combined into a
probability. So one jumpy rule cannot reject a document that the others vouch for. Texts are read
with built-in functions only.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.llm.documents import (
    WORD_PATTERN,
    hint_shuffle_hash,
    document_key,
    temp_column_name,
    evaluate_once,
    text_or_empty,
    words,
)
from postlake.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel, fit_label_model
from postlake.llm.workspace import persist_result

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3


@dataclass(frozen=True)
class Rule:
    """SQL conditions on ``text_statistics``; the rule abstains where neither is true."""

    name: str
    bad_if: str
    good_if: str = "false"

    def vote(self) -> Column:
        return (
            F.when(F.expr(self.bad_if), BAD)
            .when(F.expr(self.good_if), GOOD)
            .otherwise(ABSTAIN)
        )


DEFAULT_RULES = (
    Rule("symbols", bad_if="n_symbols > 0.1 * n_words"),
    Rule("words_without_letters", bad_if="n_letterless_words > 0.2 * n_words"),
    Rule("word_length", bad_if="word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"),
    Rule("capitals", bad_if="n_capitals > 0.3 * word_chars"),
    Rule("repeated_lines", bad_if="n_dup_lines > 0.3 * n_lines"),
    Rule("vocabulary", bad_if="n_distinct_words < pow(n_words, 0.8)"),
    Rule(
        "signs",
        bad_if="n_signs > 0.15 * word_chars",
        good_if="n_signs < 0.08 * word_chars",
    ),
    Rule(
        "repeated_phrases",
        bad_if="n_repeat_words > 0.4 * n_words",
        good_if="n_repeat_words < 0.2 * n_words",
    ),
    Rule(
        "sentence_length",
        bad_if="n_words NOT BETWEEN 2 * n_sentences AND 200 * (n_sentences + 1)",
        good_if="n_sentences > 0 AND n_words BETWEEN 4 * n_sentences AND 60 * n_sentences",
    ),
)


def text_statistics(text: Column) -> Column:
    """A struct of the counts that rules may use, each over the whole text.

    ``word_chars`` counts code points in words, ``n_dup_lines`` the lines with a word that equal an
    earlier line, and ``n_repeat_words`` the words inside any three-word window that occurs twice.
    """

    def matches(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def counts(tokens: Column, lines: Column) -> Column:
        named = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.array_join(tokens, "")),
            "n_symbols": matches("[#*$%&|<>]"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _words_in_repeats(tokens),
            "n_lines": F.size(lines),
            "n_distinct_words": F.size(F.array_distinct(tokens)),
            "n_letterless_words": matches(r"(?<!\S)[^\s\p{L}]++(?!\S)"),
            "n_signs": matches(r"[^\p{L}\s\p{M}\p{N}]"),
            "n_capitals": matches(r"\p{Lu}"),
            "n_sentences": matches(r"[.!?](?!\S)"),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in named.items())
        )

    filled_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return evaluate_once(
        words(text),
        lambda tokens: evaluate_once(filled_lines, lambda ls: counts(tokens, ls)),
    )


def _words_in_repeats(tokens: Column) -> Column:
    """Exact, in ``n log n``: hashes find the few suspect windows, whose words are then compared."""
    position_bits = 32

    def window(start: Column) -> Column:
        return F.slice(tokens, start + 1, REPEAT_WINDOW)

    def hashed(_: Column, start: Column) -> Column:
        return F.shiftleft(F.xxhash64(window(start)), position_bits) + start

    def spelled(packed: Column) -> Column:
        start = F.pmod(packed, F.lit(1 << position_bits)).cast("int")
        return F.struct(
            F.array_join(window(start), " ").alias("phrase"), start.alias("start")
        )

    # The windows that run off the end are shorter than all others, so they equal none of them.
    suspects = _filter_to_duplicates(
        F.transform(tokens, hashed), lambda p: F.shiftright(p, position_bits)
    )
    repeats = _filter_to_duplicates(
        F.transform(suspects, spelled), lambda suspect: suspect["phrase"]
    )
    covered = F.transform(
        repeats, lambda r: F.sequence(r["start"], r["start"] + REPEAT_WINDOW - 1)
    )
    return F.size(F.array_distinct(F.flatten(covered)))


def _filter_to_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """The items whose key, a leading part of the item, occurs more than once."""

    def twins(ordered: Column) -> Column:
        def has_twin(item: Column, at: Column) -> Column:
            before = F.get(ordered, at - 1)
            after = F.get(ordered, at + 1)
            return (key(item) == key(before)) | (key(item) == key(after))

        return F.filter(ordered, has_twin)

    return evaluate_once(F.sort_array(items), twins)


@dataclass(frozen=True)
class QualityAssessment:
    """The verdicts on a corpus, and what was learned about the rules on the way."""

    scores: DataFrame
    model: LabelModel


def assess_quality(
    docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, min_probability: float = 0.5
) -> QualityAssessment:
    """Score every document, reading each text once.

    ``scores`` has one row per input row: its key ``doc``, ``doc_id``, the text statistics, the
    ``votes`` in the order of the rules, ``p_good``, ``base_failed`` (too short or mostly repeats)
    and ``kept`` (not that, and ``p_good`` reaches ``min_probability``). Other columns are ignored.
    A null text is empty and fails the base test. Null ids are scored like any other, repeated rows
    each count, and an empty table gives no scores and the prior model.
    """
    measured = docs.select(
        document_key().alias("doc"),
        "doc_id",
        F.inline(F.array(text_statistics(text_or_empty()))),
    )
    voted = persist_result(measured, "quality").withColumn(
        "votes", F.array(*(r.vote() for r in rules))
    )
    model = fit_label_model(voted, [rule.name for rule in rules])
    base_failed = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    scores = voted.withColumns(
        {
            "p_good": model.probability(F.col("votes")),
            "base_failed": F.expr(base_failed),
        }
    ).withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= min_probability))
    return QualityAssessment(scores, model)


def drop_low_quality(
    docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, min_probability: float = 0.5
) -> DataFrame:
    """The rows that ``assess_quality`` keeps, unchanged."""
    key = temp_column_name()
    scores = assess_quality(docs, rules, min_probability).scores
    rejected = scores.filter("NOT kept").select(F.col("doc").alias(key)).distinct()
    return docs.join(
        hint_shuffle_hash(persist_result(rejected, "rejected")),
        document_key() == F.col(key),
        "anti",
    )
