"""What the operators agree on about documents: their identity, words and results."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITESPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Stands for a null id inside keys, so that such rows sort after all others.
NULL_ID_SENTINEL = 2**63 - 1


def text_or_empty() -> Column:
    """A document's text, with null as the empty text."""
    return F.coalesce("text", F.lit(""))


def words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def digest(value: Column | str) -> Column:
    """Sixteen bytes that stand for a value; 64 bits would collide in a large corpus."""
    return F.unhex(F.md5(value))


def document_key() -> Column:
    """Identifies and orders documents by id, even where ids are null or used for several texts."""
    known_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID_SENTINEL))
    return F.struct(known_id.alias("id"), F.xxhash64("text").alias("variant"))


def extract_doc_id(key: Column) -> Column:
    """The id inside a key."""
    return F.nullif(key["id"], F.lit(NULL_ID_SENTINEL))


def evaluate_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, however often the body's lambdas use it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def temp_column_name() -> str:
    """A column name that cannot clash with one of the caller's."""
    return f"_{uuid.uuid4().hex}"


def hint_shuffle_hash(findings: DataFrame) -> DataFrame:
    """Have a table with a row per document joined by hash, partition by partition.

    The texts are then never sorted, and a table that grows with the corpus is never broadcast on
    the evidence of its compressed size.
    """
    return findings.hint("shuffle_hash")


def join_document_results(
    docs: DataFrame,
    findings: DataFrame,
    columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Add columns to documents from a table with at most one row per document key ``doc``.

    ``columns`` gets that row as a struct, which is null for a document without findings.
    """
    key, name = temp_column_name(), temp_column_name()
    packed = hint_shuffle_hash(findings.select(F.struct(*findings.columns).alias(name)))
    # With the key made first, a caller that does not ask for the texts does not shuffle them.
    keyed = docs.withColumn(key, document_key())
    joined = keyed.join(packed, F.expr(f"{key} = {name}.doc"), "left")
    return joined.withColumns(dict(columns(F.col(name)))).drop(key, name)
