"""The embed command, and loading of externally computed vectors.

Vectors are stored in a separate serving table keyed by ``post_id``, so updating them never rewrites
the posts or the index, and they are all published in a single commit.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame

from postlake.functions.cells import utc_timestamp_literal
from postlake.functions.vectors import DEFAULT_DIMENSIONS, to_text
from postlake.operators.embeddings import (
    encode_posts,
    get_latest_vectors,
    filter_to_known_posts,
)
from postlake.operators.encoders import Encoder, TokenEncoder
from postlake.operators.latent_semantics import corpus_encoder
from postlake.operators.sentence_models import hub_encoder, onnx_encoder
from postlake.plans.warehouse import Warehouse
from postlake.schemas import VECTORS_SCHEMA
from postlake.sources.folders import Folder
from postlake.sources.store import BucketSpec, Snapshot
from postlake.sources.uploads import is_parquet_path, read_input

log = logging.getLogger(__name__)

DEFAULT_MODEL = "sentence-transformers/all-MiniLM-L6-v2"


def load_encoder(warehouse: Warehouse, model: str = DEFAULT_MODEL) -> Encoder:
    """Load an encoder from a Parquet table of token vectors, an ONNX model folder or a model name.

    The name ``learned`` selects the model trained on this warehouse's own posts.
    """
    if model == "learned":
        return corpus_encoder(warehouse.models.table("corpus_encoder"))
    if is_parquet_path(model):
        return TokenEncoder(read_input(warehouse.spark, model))
    if Folder(warehouse.spark, f"{model}/model.onnx").exists():
        return onnx_encoder(warehouse.spark, model)
    return hub_encoder(model)


def embed(
    warehouse: Warehouse, encoder: Encoder, run_time: datetime | None = None
) -> int:
    """Encode all silver posts, overwrite the serving posts' vectors and return the vector count."""
    with warehouse.serving.draft() as serving:
        vectors = encode_posts(
            warehouse.silver.table("posts"), encoder, utc_timestamp_literal(run_time)
        )
        matched_vectors = filter_to_known_posts(vectors, serving.table("posts"))
        bucket_spec = serving.findable_like("posts", "post_id", grouped=True)
        n_encoded = serving.replace("vectors", matched_vectors, findable=bucket_spec)
        serving.settings["encoder"] = encoder.name
    log.info("encoded %d posts with %s", n_encoded, encoder.name)
    return n_encoded


def embed_missing(
    warehouse: Warehouse, encoder: Encoder, run_time: datetime | None = None
) -> int:
    """Encode only the serving posts that have no vector, and return the number encoded."""
    with warehouse.serving.draft() as serving:
        require_same_encoder(serving, encoder)
        embedded_ids = serving.table("vectors", VECTORS_SCHEMA).select("post_id")
        unembedded_posts = serving.table("posts").join(
            embedded_ids, "post_id", "left_anti"
        )
        vectors = encode_posts(
            unembedded_posts, encoder, utc_timestamp_literal(run_time)
        )
        n_encoded = serving.append(
            "vectors", vectors, BucketSpec("post_id", unembedded_posts.count())
        )
        serving.settings["encoder"] = encoder.name
    log.info("encoded %d posts that had no vector", n_encoded)
    return n_encoded


def upsert_vectors(
    warehouse: Warehouse, raw_vectors: DataFrame, dimensions: int = DEFAULT_DIMENSIONS
) -> int:
    """Upsert vectors supplied as text, and return the number of posts updated.

    Invalid vectors and unknown ids are ignored. Other posts keep their existing vectors.
    """
    with warehouse.serving.draft() as serving:
        if not serving.has("vectors"):
            serving.settings.pop("encoder", None)
        updates = filter_to_known_posts(
            get_latest_vectors(raw_vectors, dimensions), serving.table("posts")
        )
        bucket_spec = BucketSpec("post_id", raw_vectors.count(), grouped=True)
        n_updated = serving.upsert(
            "vectors", updates, ["post_id"], findable=bucket_spec
        )
    log.info("attached %d delivered vectors", n_updated)
    return n_updated


def read_posts_with_vectors(serving: Snapshot) -> DataFrame:
    """Return all serving posts with ``embedding``, ``encoded_at`` and ``embedding_text``.

    These columns are null for posts that have no vector.
    """
    joined = serving.table("posts").join(
        serving.table("vectors", VECTORS_SCHEMA), "post_id", "left"
    )
    return joined.withColumn("embedding_text", to_text("embedding"))


def require_same_encoder(serving: Snapshot, encoder: Encoder) -> None:
    """Raise ``ValueError`` if the stored vectors are known to come from a different encoder."""
    stored_encoder = serving.settings.get("encoder") if serving.has("vectors") else None
    if stored_encoder not in (None, encoder.name):
        raise ValueError(
            f"the stored vectors come from {stored_encoder}, not from {encoder.name}"
        )
