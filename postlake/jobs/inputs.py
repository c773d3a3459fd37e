"""Input table readers and preprocessing steps shared across jobs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.functions.cells import utc_timestamp_literal
from postlake.operators.bronze import parse_raw_posts
from postlake.operators.embeddings import (
    normalise_embeddings,
    get_latest_vectors,
    filter_to_known_posts,
)
from postlake.operators.encoders import TokenEncoder
from postlake.operators.matching import Corpus, prepare_queries
from postlake.operators.ranking import Candidates, retrieve_candidates
from postlake.operators.silver import to_silver_posts, to_silver_posts_for_ids
from postlake.plans.build import overwrite_serving
from postlake.plans.warehouse import Warehouse
from postlake.scaling import MeasuredFrame, checkpoint, checkpoint_and_measure
from postlake.sources.tables import read_table

# Default load timestamp, fixed so that reruns produce identical rows.
RUN_TIMESTAMP = datetime(2024, 6, 1)

# Split point for before/after comparisons and train/test splits.
CUTOFF = datetime(2024, 4, 1)


@dataclass(frozen=True)
class Inputs:
    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def bronze(self) -> DataFrame:
        return parse_raw_posts(
            self.table("raw_posts"), utc_timestamp_literal(RUN_TIMESTAMP)
        )

    def silver(self) -> DataFrame:
        return to_silver_posts(self.bronze())

    def silver_among(self, post_ids: MeasuredFrame) -> DataFrame:
        return to_silver_posts_for_ids(self.bronze(), post_ids)

    def post_vectors(self) -> DataFrame:
        """Return the latest valid input vector for each silver post."""
        return filter_to_known_posts(
            get_latest_vectors(self.table("post_vectors")), self.silver()
        )

    def encoder(self) -> TokenEncoder:
        return TokenEncoder(self.table("token_vectors"))

    def query_terms(self) -> MeasuredFrame:
        return prepare_queries(self.table("search_queries"))

    def grades(self) -> DataFrame:
        """Return the relevance grades for queries still present in ``search_queries``."""
        query_ids = checkpoint_and_measure(
            self.table("search_queries").select("query_id")
        )
        return query_ids.restrict(
            self.table("relevance_grades"), "query_id", salt_by="post_id"
        )

    def query_vectors(self) -> DataFrame:
        return self.encoder().encode(
            self.table("search_queries"), F.col("query_text"), "query_id"
        )

    def post_directions(self) -> DataFrame:
        return normalise_embeddings(self.post_vectors().select("post_id", "embedding"))

    def corpus(self) -> Corpus:
        """Return an unindexed corpus, as indexing is not worth the cost for one query batch."""
        return Corpus(
            self.silver(), checkpoint(get_latest_vectors(self.table("post_vectors")))
        )

    def candidates(self) -> Candidates:
        """Retrieve and score search candidates for the saved queries."""
        return retrieve_candidates(
            self.corpus(), self.table("search_queries"), self.encoder()
        )

    def served(
        self, location: str | None, posts: DataFrame | None = None, indexed: bool = True
    ) -> Warehouse:
        """Overwrite the serving layer with silver posts (no vectors) and return the warehouse.

        If provided, ``posts`` should come directly from deduplication, which groups them by id.
        """
        warehouse = Warehouse(self.spark, location)
        posts = self.silver() if posts is None else posts
        with warehouse.serving.draft() as serving:
            overwrite_serving(
                serving, posts, indexed, self.table("raw_posts").count(), grouped=True
            )
        return warehouse


def split_at_cutoff(
    df: DataFrame, time_col: str, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split into rows before the cutoff and rows at or after it. ``time_col`` must be non-null."""
    is_before_cutoff = F.col(time_col) < utc_timestamp_literal(cutoff)
    return df.filter(is_before_cutoff), df.filter(~is_before_cutoff)
