"""Text encoders that produce unit-length embeddings."""

from __future__ import annotations

from collections.abc import Callable
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.functions import vectors
from postlake.functions.text import tokens
from postlake.scaling import checkpoint_and_measure


class Encoder(Protocol):
    """Text encoder. ``name`` identifies the model so vectors are never compared across models."""

    name: str

    def encode(self, df: DataFrame, text: Column, *passthrough_cols: str) -> DataFrame:
        """Return ``passthrough_cols`` and ``embedding``. The first column must be a unique key."""


class TokenEncoder:
    """Encode text as the L2-normalised sum of its vectors in a ``(token, weights)`` table.

    Encoding is a join followed by a sum. If the model is small enough to broadcast, token vectors
    are aggregated map-side and only the sums are shuffled.
    """

    def __init__(
        self, token_vectors: DataFrame, tokenizer: Callable[[Column], Column] = tokens
    ):
        self._split = tokenizer
        self._model = checkpoint_and_measure(
            token_vectors.select("token", "weights"),
            shortest="min(size(weights))",
            longest="max(size(weights))",
            fingerprint="hex(bit_xor(xxhash64(token, weights)))",
        )
        stats = self._model.stats
        if stats["shortest"] != stats["longest"]:
            raise ValueError("all token vectors must have the same length")
        self.dimensions: int = stats["longest"] or vectors.DEFAULT_DIMENSIONS
        self.name = f"token table {stats['fingerprint']}"

    def encode(self, df: DataFrame, text: Column, *passthrough_cols: str) -> DataFrame:
        """Encode ``text`` and count its ``known_tokens``. Text with none gets the zero vector."""
        token_rows = df.select(
            *passthrough_cols, F.explode_outer(self._split(text)).alias("token")
        )
        return (
            self._model.join_to(
                token_rows, "token", "left", salt_by=passthrough_cols[0]
            )
            .groupBy(*passthrough_cols)
            .agg(
                F.expr("int(count(weights)) AS known_tokens"),
                vectors.sum_vectors("weights", self.dimensions).alias("embedding"),
            )
            .withColumn("embedding", vectors.l2_normalize("embedding"))
        )
