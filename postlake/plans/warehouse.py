"""The warehouse: a root folder that contains every layer and is the only state commands share."""

from __future__ import annotations

from pyspark.sql import SparkSession

from postlake.sources.folders import ScratchFolder
from postlake.sources.store import Store


class Warehouse:
    """A collection of stores under one location, which defaults to a new scratch folder.

    ``bronze``   ``posts``, every scraped row with typed columns; ``refused_files``
    ``silver``   ``posts``, one cleaned row per post
    ``serving``  ``posts`` with their lexemes, ``postings`` and ``vectors``
    ``gold``     ``label_events``, the append-only label log; ``refused_files``
    ``exports``  text files for downstream systems
    ``models``   learned weights and settings, preserved across rebuilds
    """

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.location = str(location or ScratchFolder(spark, "warehouse").path).rstrip(
            "/"
        )
        self.bronze = self.store("bronze")
        self.silver = self.store("silver")
        self.serving = self.store("serving")
        self.gold = self.store("gold")
        self.exports = self.store("exports")
        self.models = self.store("models")

    def store(self, name: str) -> Store:
        """Return the named store. Concurrent jobs each write to their own store."""
        return Store(self.spark, f"{self.location}/{name}")

    def is_serving(self) -> bool:
        """Return whether a serving layer is available to search."""
        return self.serving.snapshot().has("posts")

    def layer_counts(self) -> dict[str, int]:
        """Return the row counts of each layer, with 0 for missing tables."""
        serving = self.serving.snapshot()
        return {
            "bronze_rows": self.bronze.snapshot().count("posts"),
            "silver_rows": self.silver.snapshot().count("posts"),
            "serving_rows": serving.count("posts"),
            "embedded_posts": serving.count("vectors"),
            "label_events": self.gold.snapshot().count("label_events"),
        }
