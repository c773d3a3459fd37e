"""Prepare training batches from raw documents: filter, deduplicate in three stages, and pack.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve their input columns, regardless of name and including nulls. Texts are not
truncated on read, null ids sort last, and empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.llm.bpe import Tokenizer
from postlake.llm.documents import WORD_PATTERN, temp_column_name
from postlake.llm.jobs import read_corpus_table
from postlake.llm.line_runs import remove_repeated_lines
from postlake.llm.near_duplicates import drop_near_duplicates
from postlake.llm.packing import pack_sequences
from postlake.llm.quality import drop_low_quality
from postlake.llm.substrings import remove_repeated_strings
from postlake.llm.workspace import Workspace, persist_result

# About 50 tokens, the length at which models tend to start memorising repeated passages.
REPEATED_PASSAGE_BYTES = 200


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first, and drop documents with no words left.

    Null and blank texts are also dropped. Rows with the same id and text are treated as one
    document and are all kept.
    """
    return _apply_text_operator(docs, remove_repeated_lines)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near duplicates.

    Null and blank texts form a single cluster, and duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove the remaining duplicate substrings and drop documents with no words left.

    Null and blank texts are also dropped. Identical rows count as duplicates of each other.
    """
    return _apply_text_operator(
        docs, lambda df: remove_repeated_strings(df, REPEATED_PASSAGE_BYTES)
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into batches and return one row per training sequence with its token ids."""
    return pack_sequences(docs, Tokenizer.load())


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each result as Parquet for the next stage.

    The first stage drops null and empty texts, and the third drops duplicate rows. Rows with null
    ids or other null values are processed normally, and an empty table produces no sequences.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (name, last_stage) = STAGES
    with Workspace(spark, "corpus") as workspace:
        for _, stage in cleaning_stages:
            docs = workspace.save(stage(spark, docs, sf_dir))
        return persist_result(last_stage(spark, docs, sf_dir), name)


def _apply_text_operator(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Transform the text, drop rows with no words and update ``n_chars``, keeping other columns."""
    temp_names = {
        name: temp_column_name()
        for name in docs.columns
        if name not in ("doc_id", "text")
    }
    transformed = operator(docs.withColumnsRenamed(temp_names)).filter(
        F.col("text").rlike(WORD_PATTERN)
    )
    if "n_chars" in temp_names:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        transformed = transformed.withColumn(temp_names["n_chars"], length)
    return transformed.select(
        *(F.col(temp_names.get(name, name)).alias(name) for name in docs.columns)
    )
