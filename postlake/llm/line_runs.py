"""Deduplication of repeated runs of lines, such as menus, footers, licences and quoted passages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlake.llm.documents import (
    WHITESPACE,
    digest,
    document_key,
    evaluate_once,
    join_document_results,
)
from postlake.llm.line_suffixes import find_longest_earlier_runs
from postlake.llm.spans import between, merge_spans, spans_or_empty
from postlake.llm.workspace import Workspace, persist_result
from postlake.scaling import salted_join


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 1, min_chars: int = 1, block_size: int = 65_536
) -> DataFrame:
    """Deduplicate repeated runs of lines, keeping the first occurrence of each.

    Lines are split on line feeds and trimmed before comparison. A run qualifies if it has at least
    ``min_lines`` lines and ``min_chars`` characters. By default that is every run with a non-blank
    line, however short or rare; blank lines are removed only as part of such a run. Runs never
    cross documents. Occurrences are ordered by id, then line number, and a duplicate may overlap
    its original. ``block_size`` limits the suffix array entries that a task holds at once and does
    not affect the result.

    Replaces ``text`` and adds ``removed_runs``, the maximal ranges of removed line numbers. Null
    and empty texts are unchanged, and a text with every line removed becomes empty. Null ids sort
    last, and texts sharing an id are ordered by hash. Rows with the same id and text are treated as
    one document and get the same result. Empty input returns an empty DataFrame.
    """
    if min_lines < 1 or block_size < 1:
        raise ValueError("min_lines and block_size must be positive")
    with Workspace(docs.sparkSession, "line-runs") as workspace:
        lines, max_suffix_length = workspace.save_observing(
            _find_repeated_lines(workspace, docs), "coalesce(max(end - line), 0)"
        )
        runs = find_longest_earlier_runs(
            workspace, lines, max_suffix_length, block_size
        )
        start_offsets = lines.selectExpr(
            "doc", "line AS start", "chars_so_far - chars AS chars_before"
        )
        stop_offsets = lines.selectExpr("doc", "line + 1 AS stop", "chars_so_far")
        spans = (
            runs.filter(F.col("length") >= min_lines)
            .selectExpr("doc", "line AS start", "int(line + length) AS stop")
            .join(start_offsets, ["doc", "start"])
            .join(stop_offsets, ["doc", "stop"])
            .filter(F.col("chars_so_far") - F.col("chars_before") >= min_chars)
        )
        merged_spans = persist_result(merge_spans(spans), "repeated-lines")
    return join_document_results(
        docs, merged_spans, lambda row: _remove_runs(spans_or_empty(row["spans"]))
    )


def _find_repeated_lines(workspace: Workspace, docs: DataFrame) -> DataFrame:
    """Return non-unique lines. Suffixes end at unique lines, which no repeated run can contain."""
    exploded = docs.select(document_key().alias("doc"), "text").select(
        "doc", F.posexplode(F.split("text", "\n")).alias("line", "content")
    )
    trimmed = F.btrim("content", F.lit(WHITESPACE))
    lines = workspace.save(
        exploded.select(
            "doc",
            "line",
            digest(trimmed).alias("name"),
            F.length(trimmed).alias("chars"),
        )
    )
    duplicate_digests = lines.groupBy("name").count().filter("count > 1")
    doc_window = Window.partitionBy("doc").orderBy("line")
    return (
        salted_join(lines, duplicate_digests, ["name"], "semi", salt_by="doc")
        .distinct()
        .withColumn("chars_so_far", F.sum("chars").over(doc_window))
        .withColumn("lines_skipped", F.col("line") - F.row_number().over(doc_window))
        .withColumn(
            "end", F.max("line").over(Window.partitionBy("doc", "lines_skipped")) + 1
        )
        .drop("lines_skipped")
    )


def _remove_runs(runs: Column) -> dict[str, Column]:
    def get_remaining_lines(lines: Column) -> Column:
        return F.flatten(
            between(runs, F.size(lines), lambda start, n: F.slice(lines, start, n))
        )

    text = F.array_join(evaluate_once(F.split("text", "\n"), get_remaining_lines), "\n")
    return {
        "text": F.when(F.size(runs) > 0, text).otherwise(F.col("text")),
        "removed_runs": runs,
    }
