"""Approximate corpus statistics computed from compact sketches and samples."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlake.functions.cells import month_start
from postlake.operators.lexicon import analyse_posts, postings
from postlake.scaling import (
    MeasuredFrame,
    checkpoint,
    null_safe_join,
    checkpoint_and_measure,
    checkpoint_with_metrics,
)

# 2^13 registers give distinct counts a standard error of about 1.2%.
HLL_PRECISION = 13
QUANTILE_ACCURACY = 1000
SAMPLED_POSTS = 1024
POSTS_PER_BLOCK = 65_536


def profile_communities(posts: DataFrame) -> DataFrame:
    """Compute summary statistics per subreddit and overall.

    Post counts are exact; distinct authors, distinct lexemes and score quantiles are approximate.
    """
    post_stats = posts.rollup("subreddit").agg(
        F.grouping("subreddit").cast("boolean").alias("is_total"),
        F.count("*").alias("n_posts"),
        F.hll_sketch_estimate(F.hll_sketch_agg("author_id", HLL_PRECISION)).alias(
            "n_authors"
        ),
        F.percentile_approx("score", [0.5, 0.99], QUANTILE_ACCURACY).alias("quantiles"),
    )
    lexeme_stats = (
        postings(posts, "subreddit")
        .groupBy("subreddit")
        .agg(F.hll_sketch_agg("lexeme", HLL_PRECISION).alias("sketch"))
        .rollup("subreddit")
        .agg(
            F.grouping("subreddit").cast("boolean").alias("is_total"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_lexemes"),
        )
    )
    return null_safe_join(
        post_stats, lexeme_stats, ["is_total", "subreddit"], "left"
    ).selectExpr(
        "is_total",
        "subreddit",
        "n_posts",
        "n_authors",
        "coalesce(n_lexemes, 0) AS n_lexemes",
        "quantiles[0] AS median_score",
        "quantiles[1] AS p99_score",
    )


def find_frequent_lexemes(posts: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find the lexemes that account for at least ``min_share`` of each month's tokens.

    Less frequent lexemes may be included, but none below half of ``min_share``. A frequent-items
    sketch per month tracks a fixed number of lexemes, enough to keep its error under a quarter of
    ``min_share``; the threshold lies midway between the two bounds.
    """
    threshold = 0.75 * min_share
    max_tracked = math.ceil(16 / min_share)
    posts_with_month = posts.withColumn(
        "month_start", month_start("created_utc")
    ).dropna(subset="month_start")
    return (
        postings(posts_with_month, "month_start")
        .select("month_start", "lexeme", F.explode("positions"))
        .groupBy("month_start")
        .agg(
            F.expr(
                f"approx_top_k(lexeme, {math.ceil(2 / min_share)}, {max_tracked}) AS top"
            ),
            F.count("*").alias("month_total"),
        )
        .selectExpr(
            "month_start", "inline(top) AS (lexeme, n_estimated)", "month_total"
        )
        .filter(f"n_estimated >= {threshold}D * month_total")
    )


@dataclass(frozen=True)
class MatchSummary:
    """A sampled inverted index for estimating the match count of any query.

    ``lexemes`` holds each lexeme's document frequency, ``n_posts``, and a ``sample`` of about 1,024
    of its posts (all of them for rarer lexemes). The sample of a query's rarest term is checked
    against its other terms, so the error is a fixed fraction of that term's document frequency
    regardless of corpus size. To support these checks, ``witnesses`` lists a lexeme's unsampled
    posts, but only those in a rarer lexeme's sample. The summary therefore scales with vocabulary
    size rather than post count. Posts are stored as small, delta-encoded integer ids.
    """

    lexemes: DataFrame
    witnesses: DataFrame

    @classmethod
    def of(cls, posts: DataFrame) -> MatchSummary:
        analysed_posts = analyse_posts(posts).selectExpr(
            "monotonically_increasing_id() AS row",
            "xxhash64(post_id) AS draw",
            "lexical.lexeme",
        )
        # Row ids hold the partition id above the low 33 bits. Interleave partitions to compact them.
        checkpointed, metrics = checkpoint_with_metrics(
            analysed_posts, tasks="nvl(max(shiftright(row, 33)), 0) + 1"
        )
        entries = checkpointed.selectExpr(
            f"row % {2**33} * {metrics['tasks']} + shiftright(row, 33) AS post",
            f"shiftrightunsigned(draw, 11) / {2**53} AS draw",
            "explode(lexeme) AS lexeme",
        )
        doc_frequencies = entries.groupBy("lexeme").agg(F.count("*").alias("n_posts"))
        frequent_lexemes = checkpoint_and_measure(
            doc_frequencies.filter(f"n_posts > {SAMPLED_POSTS}")
        )
        # Each post has a single hash, so the lexemes that sample it are rarer than those that do not.
        flagged_entries = frequent_lexemes.join_to(
            entries, "lexeme", "left", salt_by="post"
        ).withColumn(
            "sampled", F.expr(f"n_posts IS NULL OR draw * n_posts < {SAMPLED_POSTS}")
        )
        lexemes = (
            flagged_entries.filter("sampled")
            .groupBy("lexeme")
            .agg(
                F.expr("coalesce(max(n_posts), count(*)) AS n_posts"),
                _collect_sorted_posts(),
            )
            .select("lexeme", "n_posts", _delta_encode_posts().alias("sample"))
        )
        witnesses = (
            flagged_entries.filter("NOT sampled")
            .join(
                flagged_entries.filter("sampled").select("post").distinct(),
                "post",
                "left_semi",
            )
            .groupBy("lexeme", F.expr(f"post DIV {POSTS_PER_BLOCK} AS block"))
            .agg(_collect_sorted_posts())
            .select("lexeme", "block", _delta_encode_posts().alias("gaps"))
        )
        return cls(lexemes, witnesses)

    def estimate(self, queries: MeasuredFrame) -> DataFrame:
        """Return each query's exact ``rarest_term_posts`` and estimated match count, ``n_estimated``."""
        terms = checkpoint_and_measure(
            queries.frame.selectExpr("query_id", "terms", "explode(terms) AS lexeme")
        )
        query_lexemes = checkpoint(terms.restrict(self.lexemes, "lexeme"))
        rarest_terms = (
            terms.frame.join(query_lexemes.drop("sample"), "lexeme", "left")
            .groupBy("query_id", "terms")
            .agg(
                F.expr(
                    "min(struct(coalesce(n_posts, 0) AS rarest_term_posts, lexeme)) AS rarest"
                )
            )
            .select("query_id", "terms", "rarest.*")
        )
        sampled_postings = _decode_posting_lists(
            query_lexemes.selectExpr("lexeme", "0L AS block", "sample AS gaps")
        )
        extra_postings = _decode_posting_lists(
            terms.restrict(self.witnesses, "lexeme", salt_by="block")
        )
        match_rates = (
            rarest_terms.join(sampled_postings, "lexeme")
            .withColumns({"n_terms": F.size("terms"), "lexeme": F.explode("terms")})
            .join(
                sampled_postings.unionByName(extra_postings),
                ["lexeme", "post"],
                "left_semi",
            )
            .groupBy("query_id", "n_listed", "n_terms", "post")
            .count()
            .groupBy("query_id")
            .agg(F.expr("count_if(count = n_terms) / max(n_listed) AS share"))
        )
        return (
            queries.frame.join(rarest_terms.drop("terms"), "query_id", "left")
            .join(match_rates, "query_id", "left")
            .fillna(0)
            .selectExpr(
                "query_id",
                "rarest_term_posts",
                "bigint(round(share * rarest_term_posts)) AS n_estimated",
            )
        )


def _collect_sorted_posts() -> Column:
    return F.sort_array(F.collect_list("post")).alias("posts")


def _delta_encode_posts() -> Column:
    return F.expr(
        "transform(posts, (post, n) -> post - coalesce(get(posts, n - 1), 0))"
    )


def _decode_posting_lists(posting_lists: DataFrame) -> DataFrame:
    """Decode delta-encoded ``(lexeme, block, gaps)`` rows into ``(lexeme, post, n_listed)``."""
    deltas = posting_lists.selectExpr(
        "lexeme", "block", "size(gaps) n_listed", "posexplode(gaps) (n, gap)"
    )
    post = F.sum("gap").over(Window.partitionBy("lexeme", "block").orderBy("n"))
    return deltas.select("lexeme", post.alias("post"), "n_listed")
