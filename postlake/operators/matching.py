"""Keyword matching: find and score the posts that contain every term of a query."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.functions.scores import cover_density, inverse_document_frequency, okapi
from postlake.operators.lexicon import (
    LexemeIndex,
    analyse_posts,
    analyse_queries,
    postings,
)
from postlake.scaling import (
    MeasuredFrame,
    checkpoint_and_measure,
    checkpoint_with_metrics,
)
from postlake.sources.store import Snapshot


@dataclass(frozen=True)
class Corpus:
    """Search inputs: silver ``posts``, their ``vectors`` and an optional stored ``index``.

    When they are read from a store, ``stored`` is its snapshot, which supports lookups by ID.
    """

    posts: DataFrame
    vectors: DataFrame | None = None
    index: LexemeIndex | None = None
    stored: Snapshot | None = None

    def posts_among(self, post_ids: MeasuredFrame) -> DataFrame:
        return self._among("posts", self.posts, post_ids)

    def vectors_among(self, post_ids: MeasuredFrame) -> DataFrame:
        return self._among("vectors", self.vectors, post_ids)

    def matches(self, queries: MeasuredFrame) -> DataFrame:
        """Return the query columns, ``post_id`` and cover density score for each match."""
        if self.index is None:
            return with_cover_density(match_posts(self.posts, queries))
        return with_cover_density(match_index(self.index, queries))

    def flag_embedded(self, matches: DataFrame) -> DataFrame:
        """Add an ``embedded`` flag indicating whether each matching post has a vector."""
        embedded = self.vectors.selectExpr("post_id", "true AS embedded")
        return matches.join(embedded, "post_id", "left").fillna({"embedded": False})

    def _among(
        self, table_name: str, df: DataFrame, post_ids: MeasuredFrame
    ) -> DataFrame:
        if self.stored and self.stored.has(table_name):
            return self.stored.lookup(table_name, post_ids, "post_id")
        return post_ids.restrict(df, "post_id")


def prepare_queries(queries: DataFrame) -> MeasuredFrame:
    """Convert ``(query_id, query_text)`` to checkpointed ``(query_id, terms)`` for matching."""
    return checkpoint_and_measure(analyse_queries(queries).select("query_id", "terms"))


def match_posts(
    posts: DataFrame, queries: MeasuredFrame, *passthrough_cols: str
) -> DataFrame:
    """Match queries with a single full scan of the posts.

    Returns the query columns, ``post_id``, the posts' ``passthrough_cols`` and ``positions`` (one
    list per term). ``post_id`` and ``passthrough_cols`` must form a unique key of ``posts``.
    """
    if queries.is_small or posts.isStreaming:
        analysed = analyse_posts(posts).select("post_id", *passthrough_cols, "lexical")
        return _match_by_broadcast(analysed, _anchor_on_longest_term(queries))
    return _match_by_salted_join(postings(posts, *passthrough_cols), queries.frame)


def match_index(index: LexemeIndex, queries: MeasuredFrame) -> DataFrame:
    """Match queries against the stored index, reading only the postings for their terms.

    Document frequencies are computed first so each query can be joined on its rarest term. Queries
    with a term that is missing from the index are skipped.
    """
    if not queries.is_small:
        return _match_by_salted_join(index.entries.drop("term_bucket"), queries.frame)
    anchored_queries = _anchor_on_rarest_term(index, queries)
    lexical_agg = F.collect_list(F.struct("lexeme", "positions")).alias("lexical")
    # Repartition first: a post's postings span files, so partial aggregation only adds overhead.
    entries = index.lookup(anchored_queries).repartition("post_id")
    return _match_by_broadcast(
        entries.groupBy("post_id").agg(lexical_agg), anchored_queries
    )


def _anchor_on_rarest_term(index: LexemeIndex, queries: MeasuredFrame) -> MeasuredFrame:
    """Keep queries whose terms are all indexed, adding the rarest as the ``_anchor`` join key."""
    doc_frequencies = (
        index.lookup(queries).groupBy("lexeme").agg(F.count("*").alias("n_posts"))
    )
    anchors = (
        queries.frame.select("terms")
        .distinct()
        .withColumn("lexeme", F.explode("terms"))
        .join(F.broadcast(doc_frequencies), "lexeme")
        .groupBy("terms")
        .agg(
            F.expr("min(struct(n_posts, lexeme)) AS rarest"),
            F.count("*").alias("n_known"),
        )
        .filter("n_known = size(terms)")
        .selectExpr("terms", "rarest.lexeme AS _anchor")
    )
    anchored_queries = queries.frame.join(F.broadcast(anchors), "terms")
    return checkpoint_and_measure(
        anchored_queries.select(*queries.frame.columns, "_anchor")
    )


def _anchor_on_longest_term(queries: MeasuredFrame) -> MeasuredFrame:
    """Add each query's longest term as ``_anchor``, using length as a proxy for rarity."""
    longest_term = "array_max(transform(terms, term -> struct(length(term) AS size, term AS term))).term"
    return queries.with_column("_anchor", F.expr(longest_term), like="terms")


def _match_by_broadcast(posts: DataFrame, anchored_queries: MeasuredFrame) -> DataFrame:
    """Match by broadcasting the queries to avoid shuffling (query, post) pairs.

    Each query is joined on a single term, its ``_anchor``. The remaining terms are then checked
    against the post's lexemes.
    """
    lexeme_maps = posts.withColumn("_held", F.map_from_entries("lexical")).drop(
        "lexical"
    )
    exploded_posts = lexeme_maps.withColumn("_anchor", F.explode(F.map_keys("_held")))
    # The first and last terms are cheap to check and short-circuit the filter for most queries.
    contains_all_terms = """
        map_contains_key(_held, get(terms, 0))
        AND map_contains_key(_held, try_element_at(terms, -1))
        AND (size(terms) <= 2 OR size(array_except(terms, map_keys(_held))) = 0)"""
    return (
        anchored_queries.join_to(exploded_posts, "_anchor", salt_by="post_id")
        .filter(contains_all_terms)
        .withColumn("positions", F.expr("transform(terms, term -> _held[term])"))
        .drop("_anchor", "_held")
    )


def _match_by_salted_join(entries: DataFrame, queries: DataFrame) -> DataFrame:
    """Match a query table too large to broadcast using a salted join on lexeme and a term count."""
    query_terms = checkpoint_and_measure(
        queries.select("*", F.explode("terms").alias("lexeme"))
    )
    group_cols = [*queries.columns, *entries.drop("lexeme", "positions").columns]
    return (
        query_terms.join_to(entries, "lexeme", salt_by="post_id")
        .groupBy(*group_cols)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(lexeme, positions))).positions AS positions"
            )
        )
        .filter("size(positions) = size(terms)")
    )


def with_cover_density(matches: DataFrame) -> DataFrame:
    """Replace ``positions`` with ``n_hits``, ``n_covers`` and ``bm25``.

    ``bm25`` is the keyword score column in search results. Despite its name it holds cover density,
    which rewards term proximity and ignores term rarity and document length. Use
    :func:`score_okapi_matches` for Okapi BM25.
    """
    scored = matches.withColumn("_covers", cover_density("positions"))
    return scored.select("*", "_covers.*").drop("_covers", "positions")


def score_okapi_matches(posts: DataFrame, queries: MeasuredFrame) -> DataFrame:
    """Score every keyword match with Okapi BM25, returning ``(query_id, post_id, okapi)``."""
    doc_length = F.expr("size(flatten(lexical.positions)) AS length")
    analysed, corpus_stats = checkpoint_with_metrics(
        analyse_posts(posts).select("post_id", "lexical", doc_length),
        size="count(*)",
        mean="avg(length)",
    )
    idf = inverse_document_frequency(F.col("n_posts"), corpus_stats["size"]).alias(
        "idf"
    )
    weighted_queries = (
        compute_document_frequencies(analysed, queries)
        .groupBy("query_id")
        .agg(F.sort_array(F.collect_list(F.struct("lexeme", idf))).alias("rarity"))
        .selectExpr("query_id", "rarity.lexeme AS terms", "rarity.idf AS idfs")
    )
    return (
        match_posts(analysed, checkpoint_and_measure(weighted_queries), "length")
        .withColumn("relative_length", F.col("length") / (corpus_stats["mean"] or 1.0))
        .select(
            "query_id",
            "post_id",
            okapi("positions", "idfs", "relative_length").alias("okapi"),
        )
    )


def compute_document_frequencies(posts: DataFrame, queries: MeasuredFrame) -> DataFrame:
    """Return ``(query_id, lexeme, n_posts)`` per query term, with 0 if no post contains it."""
    query_terms = checkpoint_and_measure(
        queries.frame.select("query_id", F.explode("terms").alias("lexeme"))
    )
    matched_postings = query_terms.restrict(
        postings(posts), "lexeme", salt_by="post_id"
    )
    doc_frequencies = matched_postings.groupBy("lexeme").agg(
        F.count("*").alias("n_posts")
    )
    return query_terms.frame.join(doc_frequencies, "lexeme", "left").fillna(
        {"n_posts": 0}
    )
