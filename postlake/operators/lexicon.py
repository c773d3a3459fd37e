"""Lexical analysis of posts and queries, and the inverted index from lexemes to posts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.functions.cells import sql_string_literals, string_array_literal
from postlake.functions.english import STOP_WORDS
from postlake.functions.text import lexemes, lexical, post_text, tokens
from postlake.scaling import MAX_LISTED_KEYS, MeasuredFrame, hash_bucket

MIN_TERM_BUCKETS = 8
MAX_TERM_BUCKETS = 8192
POSTS_PER_TERM_BUCKET = 2_000_000


def analyse_posts(posts: DataFrame) -> DataFrame:
    """Add ``n_tokens`` and ``lexical`` unless the posts are already analysed. Does not shuffle."""
    if "lexical" in posts.columns:
        return posts
    return (
        posts.withColumn("_tokens", tokens(post_text()))
        .withColumns({"n_tokens": F.size("_tokens"), "lexical": lexical("_tokens")})
        .drop("_tokens")
    )


def analyse_queries(queries: DataFrame) -> DataFrame:
    """Add ``terms``, the sorted lexemes of ``query_text``. Quotes and operators are not parsed."""
    return queries.withColumn("terms", lexemes("query_text"))


def has_lexemes() -> Column:
    """Check whether a post has any lexeme. Only needs stop word removal, not stemming."""
    return (
        F.size(
            F.array_except(
                tokens(post_text()), string_array_literal(sorted(STOP_WORDS))
            )
        )
        > 0
    )


def postings(posts: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per ``(lexeme, post_id)`` with ``positions`` and ``passthrough_cols``."""
    entries = analyse_posts(posts).select(
        "post_id", *passthrough_cols, F.inline("lexical")
    )
    return entries.select("lexeme", "post_id", "positions", *passthrough_cols)


def choose_term_bucket_count(n_posts: int) -> int:
    return min(
        max(MIN_TERM_BUCKETS, n_posts // POSTS_PER_TERM_BUCKET), MAX_TERM_BUCKETS
    )


def with_term_bucket(entries: DataFrame, n_buckets: int) -> DataFrame:
    return entries.withColumn("term_bucket", hash_bucket("lexeme", n_buckets))


@dataclass(frozen=True)
class LexemeIndex:
    """Stored inverted index, partitioned by ``term_bucket`` with each file sorted by lexeme."""

    entries: DataFrame
    n_buckets: int

    def lookup(self, queries: MeasuredFrame) -> DataFrame:
        """Return the postings for the ``terms`` of a small query table.

        A short lexeme list is pushed down as literals to enable partition pruning and row group
        skipping. A long list would prune little, so it uses a broadcast semi join instead.
        """
        query_lexemes = queries.frame.select(F.explode("terms").alias("lexeme"))
        lexeme_rows = with_term_bucket(query_lexemes, self.n_buckets).take(
            MAX_LISTED_KEYS + 1
        )
        if len(lexeme_rows) > MAX_LISTED_KEYS:
            return self.entries.join(F.broadcast(query_lexemes), "lexeme", "left_semi")
        if not lexeme_rows:
            return self.entries.limit(0)
        terms = sql_string_literals(sorted({row.lexeme for row in lexeme_rows}))
        buckets = ", ".join(sorted({str(row.term_bucket) for row in lexeme_rows}))
        return self.entries.filter(
            f"term_bucket IN ({buckets}) AND lexeme IN ({terms})"
        )


def group_postings_by_post(entries: DataFrame) -> DataFrame:
    """Aggregate postings into ``lexemes``, ``n_lexemes`` and ``n_positions`` per post."""
    return entries.groupBy("post_id").agg(
        F.sort_array(F.collect_list("lexeme")).alias("lexemes"),
        F.expr("int(count(*)) AS n_lexemes"),
        F.expr("int(sum(size(positions))) AS n_positions"),
    )


def diff_postings(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the postings that were added, removed or moved between two versions of an index."""
    return (
        old.selectExpr("lexeme", "post_id", "positions AS old_positions")
        .join(
            new.selectExpr("lexeme", "post_id", "positions AS new_positions"),
            ["lexeme", "post_id"],
            "full",
        )
        .filter("NOT old_positions <=> new_positions")
        .selectExpr(
            "lexeme",
            "post_id",
            """CASE WHEN old_positions IS NULL THEN 'added'
                    WHEN new_positions IS NULL THEN 'removed'
                    ELSE 'moved' END AS change""",
            "old_positions",
            "new_positions",
        )
    )


def vocabulary(posts: DataFrame) -> DataFrame:
    """Compute frequency statistics that measure each lexeme's selectivity as a search term."""
    return (
        postings(posts, "subreddit")
        .groupBy("lexeme")
        .agg(
            F.count("*").alias("n_posts"),
            F.expr("sum(size(positions)) AS n_occurrences"),
            F.expr("max(size(positions)) AS max_in_post"),
            F.count_distinct("subreddit").alias("n_subreddits"),
        )
        .withColumn("post_share", F.try_divide("n_posts", F.lit(posts.count())))
    )
