"""Cleaning, tokenisation and lexeme extraction for post text."""

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from postlake.functions.english import lexeme
from postlake.schemas import LEXICAL_TYPE

SNIPPET_LENGTH = 300

_TOKEN_PATTERN = r"[\p{L}\p{N}]+"
_BLANK_PATTERN = r"^\p{Zs}*+\z"
_BLANK_OR_DELETED_PATTERN = r"(?i)^\p{Zs}*+(?:\[deleted\]|\[removed\])?\p{Zs}*+\z"
_STEM_CACHE_SIZE = 1 << 18


def clean_title(title: Column) -> Column:
    """Return the title unchanged, or null if it contains only spaces."""
    return F.when(~title.rlike(_BLANK_PATTERN), title)


def clean_body(body: Column) -> Column:
    """Return the body unchanged, or null if it contains only spaces or a deletion marker."""
    return F.when(~body.rlike(_BLANK_OR_DELETED_PATTERN), body)


def post_text(title: str = "title_clean", body: str = "text_clean") -> Column:
    """Join title and body with two newlines for analysis and embedding, treating nulls as empty."""
    return F.expr(rf"concat(coalesce({title}, ''), '\n\n', coalesce({body}, ''))")


def snippet(body: str = "text_clean") -> Column:
    """Truncate the body for display in search results. Null becomes an empty string."""
    return F.expr(f"left(coalesce({body}, ''), {SNIPPET_LENGTH})")


def tokens(text: Column | str) -> Column:
    """Split text into lowercase alphanumeric tokens. Null becomes an empty array."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(_TOKEN_PATTERN), 0
    )


def lexical(token_list: Column | str) -> Column:
    """Return the distinct lexemes in code point order, each with its 1-based token positions.

    Spark has no stemmer. Joining every token to a stemmed vocabulary and regrouping would shuffle
    the whole corpus twice, on its most skewed key, so each task stems its own Arrow batches.
    """

    def analyse(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cached_lexeme = lru_cache(_STEM_CACHE_SIZE)(lexeme)
        for batch in batches:
            yield _group_positions(batch, cached_lexeme)

    # Mark the UDF nondeterministic so Catalyst does not re-evaluate it in pushed-down filters.
    return F.arrow_udf(analyse, LEXICAL_TYPE).asNondeterministic()(token_list)


def lexemes(text: Column | str) -> Column:
    """Return the text's distinct lexemes in code point order."""
    return lexical(tokens(text))["lexeme"]


def _group_positions(
    token_lists: pa.ListArray, to_lexeme: Callable[[str], str | None]
) -> pa.ListArray:
    words = token_lists.flatten().dictionary_encode()
    stems = pa.array(
        [to_lexeme(word) for word in words.dictionary.to_pylist()], pa.string()
    )
    vocabulary = stems.drop_null().unique().sort()
    lexeme_ids = (
        pc.index_in(stems, vocabulary)
        .fill_null(-1)
        .to_numpy()[words.indices.to_numpy()]
    )

    lengths = token_lists.value_lengths().fill_null(0).to_numpy()
    row_ids = np.repeat(np.arange(len(token_lists)), lengths)
    token_positions = (
        np.arange(len(row_ids)) - (np.cumsum(lengths) - lengths)[row_ids] + 1
    )

    valid_indices = np.flatnonzero(lexeme_ids >= 0)
    group_keys = row_ids[valid_indices] * len(vocabulary) + lexeme_ids[valid_indices]
    order = np.argsort(group_keys, kind="stable")
    group_starts = np.flatnonzero(np.diff(group_keys[order], prepend=-1))
    first_indices = valid_indices[order[group_starts]]

    positions = pa.ListArray.from_arrays(
        np.append(group_starts, len(valid_indices)),
        token_positions[valid_indices[order]].astype(np.int32),
    )
    entries = pa.StructArray.from_arrays(
        [vocabulary.take(lexeme_ids[first_indices]), positions], ["lexeme", "positions"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(row_ids[first_indices], np.arange(len(token_lists) + 1)),
        entries,
    )
