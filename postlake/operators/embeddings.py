"""Post embeddings, either computed in the pipeline or delivered as text by an external encoder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.functions import vectors
from postlake.functions.text import post_text
from postlake.operators.encoders import Encoder
from postlake.operators.silver import clean_posts, build_precedence_key, drop_null_ids


def encode_posts(posts: DataFrame, encoder: Encoder, encoded_at: Column) -> DataFrame:
    """Encode all posts, including empty ones, rounding to six decimals to match the text format."""
    return encoder.encode(posts, post_text(), "post_id").select(
        "post_id",
        vectors.round_vector("embedding").alias("embedding"),
        encoded_at.alias("encoded_at"),
    )


def validate_deliveries(
    deliveries: DataFrame, dimensions: int = vectors.DEFAULT_DIMENSIONS
) -> DataFrame:
    """Add each delivery's ``status`` and, where that is ``ok``, its ``embedding`` and ``norm``."""
    parsed_embedding = F.when(
        F.col("status") == "ok", vectors.from_text("embedding_text")
    )
    return (
        deliveries.withColumn(
            "status", vectors.text_status("embedding_text", dimensions)
        )
        .withColumn("embedding", parsed_embedding)
        .withColumn("norm", vectors.norm("embedding"))
    )


def get_latest_vectors(
    deliveries: DataFrame, dimensions: int = vectors.DEFAULT_DIMENSIONS
) -> DataFrame:
    """Return the latest valid vector per post ID, unnormalised. Deduplicates before parsing."""
    return (
        deliveries.filter(vectors.text_status("embedding_text", dimensions) == "ok")
        .groupBy("post_id")
        .agg(F.max(F.struct("encoded_at", "embedding_text")).alias("latest"))
        .select(
            "post_id",
            vectors.from_text("latest.embedding_text").alias("embedding"),
            "latest.encoded_at",
        )
    )


def find_stale_vectors(bronze: DataFrame, post_vectors: DataFrame) -> DataFrame:
    """Find posts whose current text differs from their text at encoding time.

    The text at encoding time comes from the highest-precedence record ingested by then, or from the
    earliest ingestion if the post was encoded before it was scraped. ``text_since`` is the first
    time the current text was ingested after encoding. Reverted edits do not make a vector stale.
    """
    records = clean_posts(drop_null_ids(bronze)).withColumn(
        "digest", F.sha2(post_text(), 256)
    )
    ingestions = records.groupBy("post_id", "digest", "ingested_at").agg(
        F.max(build_precedence_key()).alias("copy")
    )
    ingestion_lag = "greatest(ingested_at, encoded_at) - encoded_at"
    versions = (
        ingestions.join(post_vectors.select("post_id", "encoded_at"), "post_id")
        .groupBy("post_id", "encoded_at", "digest")
        .agg(
            F.min("ingested_at").alias("first_seen"),
            F.expr(
                "min(ingested_at) FILTER (WHERE ingested_at > encoded_at) AS next_seen"
            ),
            F.max("copy").alias("standing_now"),
            F.expr(f"max(struct(-({ingestion_lag}), copy)) AS standing_then"),
        )
    )
    return (
        versions.groupBy("post_id", "encoded_at")
        .agg(
            F.count("*").alias("n_texts"),
            F.min("first_seen").alias("first_scraped"),
            F.max_by("next_seen", "standing_now").alias("text_since"),
            F.expr(
                "max_by(digest, standing_then) != max_by(digest, standing_now) AS outdated"
            ),
        )
        .filter("outdated")
        .select("post_id", "n_texts", "first_scraped", "encoded_at", "text_since")
    )


def filter_to_known_posts(post_vectors: DataFrame, posts: DataFrame) -> DataFrame:
    return post_vectors.join(posts.select("post_id"), "post_id", "left_semi")


def normalise_embeddings(df: DataFrame) -> DataFrame:
    """L2-normalise ``embedding``, keeping only rows with a non-zero vector."""
    # Filter via explode: a row filter would be pushed down and parse or encode every vector twice.
    nonzero_embeddings = F.filter(
        F.array(vectors.l2_normalize("embedding")), vectors.is_nonzero
    )
    return df.withColumn("embedding", F.explode(nonzero_embeddings))
