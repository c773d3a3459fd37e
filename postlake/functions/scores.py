"""Relevance scoring, score normalisation and ranking keys."""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

COVER_WEIGHT = 0.1
OKAPI_K1 = 1.2
OKAPI_B = 0.75


def cover_density(positions: str) -> Column:
    """Compute ``(n_hits, n_covers, bm25)`` from a column with one position list per query term.

    A cover is a minimal span containing every term, and adds ``0.1 / (1 + non-query words in it)``
    (Clarke, Cormack and Tudhope, 2000). A single pass finds all covers by tracking the latest hit
    per term. Once every term is present, it scores a cover and evicts the oldest hit.
    """
    hits_sql = f"""
        transform(
            sort_array(flatten(transform({positions},
                (places, term) ->
                    transform(places, place -> struct(place AS place, term AS term))))),
            (hit, n) -> struct(hit.term AS term, hit.place - n AS misses))"""
    multi_term_sql = f"""
        aggregate(
            {hits_sql},
            struct(CAST(array() AS ARRAY<STRUCT<term: INT, misses: INT>>) AS open,
                   0 AS n_covers, 0D AS density),
            (seen, hit) -> IF(
                size(seen.open) = size({positions}) - 1
                    AND NOT array_contains(seen.open.term, hit.term),
                struct(array_append(slice(seen.open, 2, size(seen.open)), hit) AS open,
                       seen.n_covers + 1 AS n_covers,
                       seen.density + {COVER_WEIGHT}D / (1 + hit.misses - seen.open[0].misses)
                           AS density),
                struct(array_append(filter(seen.open, old -> old.term != hit.term), hit) AS open,
                       seen.n_covers AS n_covers, seen.density AS density)),
            seen -> struct(size(flatten({positions})) AS n_hits, seen.n_covers AS n_covers,
                           round(seen.density, 9) AS bm25))"""
    single_term_sql = f"""
        struct(size({positions}[0]) AS n_hits, size({positions}[0]) AS n_covers,
               rint({COVER_WEIGHT}D * size({positions}[0]) * 1e9) / 1e9 AS bm25)"""
    return F.expr(f"IF(size({positions}) = 1, {single_term_sql}, {multi_term_sql})")


def inverse_document_frequency(doc_frequency: Column, n_posts: int) -> Column:
    return F.log(1 + (n_posts - doc_frequency + 0.5) / (doc_frequency + 0.5))


def okapi(positions: str, idfs: str, relative_length: str) -> Column:
    """Compute Okapi BM25 from per-term positions and IDFs, and post length relative to the mean."""
    length_norm = f"{OKAPI_K1}D * ({1 - OKAPI_B}D + {OKAPI_B}D * {relative_length})"
    return F.expr(f"""
        aggregate(
            zip_with({positions}, {idfs}, (places, idf) ->
                idf * size(places) * {OKAPI_K1 + 1}D / (size(places) + {length_norm})),
            0D, (total, part) -> total + part)""")


def min_max_scale(score: str, low: Column, high: Column) -> Column:
    """Return ``(score - low) / (high - low)``, or 1 when the minimum and maximum are equal."""
    return F.coalesce(F.try_divide(F.col(score) - low, high - low), F.lit(1.0))


def fraction_of_group(count_column: str, window: WindowSpec) -> Column:
    """Divide a count by its total over the window."""
    return F.col(count_column) / F.sum(count_column).over(window)


def round_for_ranking(score: str) -> Column:
    """Return a rounded sort key for a score, so floating-point noise does not affect ranking."""
    return F.expr(f"rint({score} * 1e9) + 0D")
