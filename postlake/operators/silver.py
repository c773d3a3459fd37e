"""Deduplicate and clean bronze rows into one silver row per post."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.functions.text import clean_body, clean_title
from postlake.scaling import MeasuredFrame, checkpoint, checkpoint_and_measure
from postlake.schemas import SILVER_COLUMNS

# Duplicates are compared on these columns in order and the greatest is kept; nulls sort lowest.
# Every content column is included, so the result never depends on row order.
PRECEDENCE = (
    "created_utc",
    "ingested_at",
    "score",
    "num_comments",
    "subreddit",
    "author",
    "title",
    "selftext",
    "url",
    "flair",
    "source_file",
)
_NARROW_PRECEDENCE = PRECEDENCE[:4]

# Stored with the silver columns so that an incoming row can be compared with a stored post without
# rereading bronze. The blanked columns hold only text that cleaning removed, so they stay small.
MERGE_COLUMNS = ("ingested_at", "blanked_title", "blanked_body")

_PRE_CLEANING_EXPRESSIONS = {
    "author": "{row}author_id",
    "title": "coalesce({row}title_clean, {row}blanked_title)",
    "selftext": "coalesce({row}text_clean, {row}blanked_body)",
}


def latest_copy_agg() -> Column:
    """Return an aggregate expression that selects the highest-precedence bronze row as a struct.

    Unlike a ranking window, this is partially aggregated before the shuffle, so each task emits
    one row per post regardless of the number of duplicates.
    """
    return F.expr(f"max(struct({', '.join(PRECEDENCE)}, run_id))")


def drop_null_ids(bronze: DataFrame) -> DataFrame:
    return bronze.filter("post_id IS NOT NULL")


def deduplicate_posts(bronze: DataFrame) -> DataFrame:
    """Return the highest-precedence bronze row for each non-null ``post_id``."""
    deduplicated = (
        drop_null_ids(bronze).groupBy("post_id").agg(latest_copy_agg().alias("winner"))
    )
    return deduplicated.select("post_id", "winner.*")


def clean_posts(posts: DataFrame) -> DataFrame:
    """Null out empty titles and empty or deleted bodies; return the silver and merge columns."""
    cleaned_cols = {
        "author_id": F.col("author"),
        "title_clean": clean_title(F.col("title")),
        "text_clean": clean_body(F.col("selftext")),
    }
    return posts.withColumns(cleaned_cols).selectExpr(
        *SILVER_COLUMNS,
        "ingested_at",
        "IF(title_clean IS NULL, title, NULL) AS blanked_title",
        "IF(text_clean IS NULL, selftext, NULL) AS blanked_body",
    )


def to_silver_posts(bronze: DataFrame) -> DataFrame:
    """Deduplicate and then clean, so that a newer deleted version supersedes an older intact one."""
    return clean_posts(deduplicate_posts(bronze))


def to_silver_posts_for_ids(bronze: DataFrame, post_ids: MeasuredFrame) -> DataFrame:
    """Return the silver posts for ``post_ids``, filtering before the shuffle if the id set is small."""
    if post_ids.select("post_id").is_small:
        return to_silver_posts(post_ids.restrict(bronze, "post_id"))
    return post_ids.restrict(to_silver_posts(bronze), "post_id")


def select_upserts(
    lookup_stored: Callable[[MeasuredFrame], DataFrame],
    incoming_posts: DataFrame,
    with_previous: bool = False,
) -> DataFrame:
    """Return the incoming silver posts that supersede a stored post or are new (``is_new``).

    ``lookup_stored`` fetches stored posts by id. A few narrow columns decide most comparisons, so
    stored text is read only for ties or, if ``with_previous`` is set, for all replaced posts. The
    fetched rows are returned in the ``previous`` struct. Other incoming posts are not reshuffled,
    unless even the narrow columns of the matching stored posts are too large to broadcast.
    """
    incoming = checkpoint_and_measure(incoming_posts)
    narrow_key = F.struct(*_NARROW_PRECEDENCE)
    stored_keys = checkpoint_and_measure(
        lookup_stored(incoming).select("post_id", narrow_key.alias("held"))
    )
    candidates = checkpoint(
        stored_keys.join_to(incoming.frame, "post_id", "left")
        .withColumn("is_new", F.col("held").isNull())
        .filter(F.col("is_new") | (narrow_key >= F.col("held")))
    )
    needs_text = (
        ~F.col("is_new") if with_previous else narrow_key.eqNullSafe(F.col("held"))
    )
    unresolved, resolved = (
        candidates.filter(cond).drop("held") for cond in (needs_text, ~needs_text)
    )
    stored_posts = lookup_stored(checkpoint_and_measure(unresolved.select("post_id")))
    previous = stored_posts.selectExpr("post_id", "struct(*) AS previous")
    should_upsert = F.col("previous").isNull() | (
        build_precedence_key() > build_precedence_key("previous.")
    )
    upserts = unresolved.join(previous, "post_id", "left").filter(should_upsert)
    return upserts.unionByName(resolved, allowMissingColumns=True)


def build_precedence_key(prefix: str = "") -> Column:
    """Build the comparison key for a cleaned row. Use ``prefix`` for a row nested in a struct."""
    fields = (
        f"{_PRE_CLEANING_EXPRESSIONS.get(name, '{row}' + name)} AS {name}"
        for name in PRECEDENCE
    )
    return F.expr(f"struct({', '.join(fields)})".format(row=prefix))
