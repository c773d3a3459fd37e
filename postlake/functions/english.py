"""English stop words and stemming, based on Porter's published Snowball (Porter2) algorithm."""

from __future__ import annotations

import re

# The Snowball English stop words.
STOP_WORDS = frozenset("""
    i me my myself we our ours ourselves you your yours yourself yourselves he him his himself she
    her hers herself it its itself they them their theirs themselves what which who whom this that
    these those am is are was were be been being have has had having do does did doing a an the and
    but if or because as until while of at by for with about against between into through during
    before after above below to from up down in out on off over under again further then once here
    there when where why how all any both each few more most other some such no nor not only own
    same so than too very s t can will just don should now
    """.split())


def _parse_rules(text: str) -> dict[str, str]:
    return dict(rule.split(">") for rule in text.split())


# Porter2 exception words and the suffix rules for steps 2 to 4, written as "from>to".
_IRREGULAR_STEMS = _parse_rules("""
    skis>ski skies>sky dying>die lying>lie tying>tie idly>idl gently>gentl ugly>ugli early>earli
    only>onli singly>singl sky>sky news>news howe>howe atlas>atlas cosmos>cosmos bias>bias
    andes>andes
    """)
_STEP_1A_INVARIANTS = (
    "inning outing canning herring earring proceed exceed succeed".split()
)
_STEP_2 = _parse_rules("""
    tional>tion enci>ence anci>ance abli>able entli>ent izer>ize ization>ize ational>ate ation>ate
    ator>ate alism>al aliti>al alli>al fulness>ful ousli>ous ousness>ous iveness>ive iviti>ive
    biliti>ble bli>ble ogi>og fulli>ful lessli>less li>
    """)
_STEP_3 = _parse_rules(
    "tional>tion ational>ate alize>al icate>ic iciti>ic ical>ic ful> ness> ative>"
)
_STEP_4 = _parse_rules(
    "al> ance> ence> er> ic> able> ible> ant> ement> ment> ent> ism> ate> iti> ous> ive> ize> ion>"
)
_REQUIRED_PRECEDING_LETTERS = {"ogi": "l", "li": "cdeghkmnrt", "ion": "st"}

_SORTED_SUFFIX_RULES = [
    (tuple(sorted(step, key=len, reverse=True)), step)
    for step in (_STEP_2, _STEP_3, _STEP_4)
]
_VOWEL = re.compile("[aeiouy]")
_CONSONANT_Y = re.compile("(^|[aeiouy])y")
_SYLLABLE = "[^aeiouy]*[aeiouy]+[^aeiouy]"
_REGIONS = re.compile(f"(gener|commun|arsen|{_SYLLABLE}|.*)({_SYLLABLE}|.*)")
_SHORT_SYLLABLE_ENDING = re.compile(
    "(?:[^aeiouy][aeiouy][^aeiouywxY]|^[aeiouy][^aeiouy])$"
)


def lexeme(token: str) -> str | None:
    """Stem a lowercase token. Stop words return None, and tokens with digits are unchanged."""
    if token in STOP_WORDS:
        return None
    return stem(token) if token.isalpha() else token


def stem(word: str) -> str:
    """Return the stem of a lowercase word."""
    if len(word) < 3 or word in _IRREGULAR_STEMS:
        return _IRREGULAR_STEMS.get(word, word)
    if "y" in word:
        word = _CONSONANT_Y.sub(r"\1Y", word)
    regions = _REGIONS.match(word)
    r1, r2 = regions.end(1), regions.end(2)

    word = _strip_plural_suffix(word)
    if word in _STEP_1A_INVARIANTS:
        return word
    word = _strip_verb_suffix(word, r1)
    if len(word) > 2 and word[-1] in "yY" and word[-2] not in "aeiouy":
        word = word[:-1] + "i"
    for suffixes, step in _SORTED_SUFFIX_RULES:
        if word.endswith(suffixes):
            suffix = next(suffix for suffix in suffixes if word.endswith(suffix))
            base = word.removesuffix(suffix)
            region_start = r2 if step is _STEP_4 or suffix == "ative" else r1
            if len(base) >= region_start and base[
                -1
            ] in _REQUIRED_PRECEDING_LETTERS.get(suffix, base[-1]):
                word = base + step[suffix]

    base = word[:-1]
    if word.endswith(("e", "ll")) and len(base) >= r2:
        word = base
    elif (
        word.endswith("e")
        and len(base) >= r1
        and not _SHORT_SYLLABLE_ENDING.search(base)
    ):
        word = base
    return word.replace("Y", "y")


def _strip_plural_suffix(word: str) -> str:
    if word.endswith("sses"):
        return word[:-2]
    if word.endswith(("ied", "ies")):
        return word[:-2] if len(word) > 4 else word[:-1]
    if word.endswith("s") and word[-2] not in "us" and _VOWEL.search(word[:-2]):
        return word[:-1]
    return word


def _strip_verb_suffix(word: str, r1: int) -> str:
    without_ly = word.removesuffix("ly")
    if without_ly.endswith("eed"):
        return without_ly[:-1] if len(without_ly) - 3 >= r1 else word
    base = (
        without_ly.removesuffix("ed")
        if without_ly.endswith("ed")
        else without_ly.removesuffix("ing")
    )
    if base == without_ly or not _VOWEL.search(base):
        return word
    if base.endswith(("bb", "dd", "ff", "gg", "mm", "nn", "pp", "rr", "tt")):
        return base[:-1]
    if base.endswith(("at", "bl", "iz")) or (
        len(base) == r1 and _SHORT_SYLLABLE_ENDING.search(base)
    ):
        return base + "e"
    return base
