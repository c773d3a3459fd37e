"""Parse scraped text into typed rows with lineage. No rows are dropped; invalid values become null."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.functions.cells import (
    MISSING_MARKERS,
    lenient_integer,
    lenient_timestamp,
    null_if_missing,
    build_run_id,
    string_map_literal,
)
from postlake.schemas import BRONZE_COLUMNS, POST_COLUMNS
from postlake.sources.sheets import get_sheet_metadata, explode_sheet_rows

# Alternative headers that exports use for each post column, in addition to its canonical name.
HEADER_ALIASES = {
    "post_id": ("Post ID", "id"),
    "subreddit": ("Subreddit",),
    "author": ("Author",),
    "created_utc": ("Created (UTC)",),
    "title": ("Title",),
    "selftext": ("Text",),
    "url": ("URL",),
    "score": ("Score",),
    "num_comments": ("Number of Comments",),
    "flair": ("Flair", "link_flair_text"),
}

PARSERS = {
    "created_utc": lenient_timestamp,
    "score": lenient_integer,
    "num_comments": lenient_integer,
}

_ID_HEADER_PATTERN = r"(?i)^(?:id|postid|post_id)\z"


def parse_raw_posts(
    raw_posts: DataFrame,
    run_timestamp: Column,
    missing_markers: Sequence[str] = MISSING_MARKERS,
) -> DataFrame:
    """Build bronze rows from the ten string post columns, ``source_file`` and ``ingested_at``."""
    typed_cols = {
        name: (
            PARSERS[name](name)
            if name in PARSERS
            else null_if_missing(name, missing_markers)
        )
        for name in POST_COLUMNS
    }
    lineage_cols = {
        "id": typed_cols["post_id"],
        "run_id": build_run_id("run", run_timestamp),
    }
    return raw_posts.withColumns({**typed_cols, **lineage_cols}).selectExpr(
        *BRONZE_COLUMNS
    )


def validate_post_sheets(
    sheets: DataFrame, aliases: Mapping[str, str] | None = None
) -> DataFrame:
    """Map each decoded file's header to post columns, and accept or reject the file.

    Adds ``canonical`` (the post column for each header, or null), ``fallback_no`` (the 1-based
    position of the id-like column used when the id header is missing, or 0) and ``status``.
    ``aliases`` maps additional headers, matched exactly, to post columns and overrides the defaults.
    """
    default_aliases = {
        alias: name
        for name, variants in HEADER_ALIASES.items()
        for alias in (name, *variants)
    }
    header_mapping = {**default_aliases, **(aliases or {})}
    if unknown_cols := sorted(set(header_mapping.values()) - set(POST_COLUMNS)):
        raise ValueError(
            f"an alias must name one of {', '.join(POST_COLUMNS)}; got {unknown_cols}"
        )
    lookup = string_map_literal(header_mapping)
    fallback_no_expr = f"""
        IF(array_position(canonical, 'post_id') > 0, 0,
           array_position(transform(header, h -> replace(h, ' ') RLIKE r'{_ID_HEADER_PATTERN}'), true))"""
    apply_fallback_expr = (
        "transform(canonical, (name, n) -> IF(n + 1 = fallback_no, 'post_id', name))"
    )
    status_expr = """
        CASE WHEN problem IS NOT NULL THEN problem
             WHEN array_position(canonical, 'post_id') = 0 THEN 'no_id_column'
             WHEN array_compact(canonical) != array_distinct(array_compact(canonical))
             THEN 'ambiguous'
             ELSE 'accepted' END"""
    return (
        sheets.withColumn(
            "canonical", F.transform("header", lambda h: F.try_element_at(lookup, h))
        )
        .withColumn("fallback_no", F.expr(fallback_no_expr))
        .withColumn("canonical", F.expr(apply_fallback_expr))
        .withColumn("status", F.expr(status_expr))
    )


def get_header_mapping(validated_sheets: DataFrame) -> DataFrame:
    """Return one row per header cell with its target post column, if any, and the mapping rule."""
    return (
        get_sheet_metadata(validated_sheets)
        .selectExpr(
            "path", "canonical", "fallback_no", "posexplode(header) AS (n, header)"
        )
        .selectExpr(
            "path",
            "n + 1 AS column_no",
            "header",
            "canonical[n] AS canonical",
            """CASE WHEN n + 1 = fallback_no THEN 'fallback'
                    WHEN canonical[n] IS NULL THEN 'dropped'
                    ELSE 'alias' END AS mapped_by""",
        )
    )


def get_rejected_post_files(validated_sheets: DataFrame) -> DataFrame:
    """Return the rejected files with the details needed to fix them."""
    rejected = get_sheet_metadata(validated_sheets).filter("status != 'accepted'")
    return rejected.select("path", "received_at", "status", "reason", "header")


def extract_posts_from_sheets(
    validated_sheets: DataFrame, run_timestamp: Column
) -> DataFrame:
    """Extract bronze rows from accepted files. Missing columns are null; unmapped ones are dropped."""
    column_exprs = (
        f"get(cells, int(array_position(canonical, '{name}')) - 1) AS {name}"
        for name in POST_COLUMNS
    )
    rows = explode_sheet_rows(
        validated_sheets.filter("status = 'accepted'")
    ).withColumn("ingested_at", run_timestamp)
    raw_posts = rows.selectExpr(*column_exprs, "path AS source_file", "ingested_at")
    return parse_raw_posts(raw_posts, F.col("ingested_at"), missing_markers=())
