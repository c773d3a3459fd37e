"""Approximate corpus statistics using sketches, for when exact computation is too expensive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlake.jobs.inputs import Inputs
from postlake.operators import sketches
from postlake.operators.sketches import MatchSummary
from postlake.plans.warehouse import Warehouse
from postlake.session import setting


def approx_community_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct authors, vocabulary size and score quantiles, per community and overall."""
    return sketches.profile_communities(Inputs(spark, data_dir).silver())


def approx_frequent_lexemes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent lexemes in each month's posts."""
    return sketches.find_frequent_lexemes(Inputs(spark, data_dir).silver())


def approx_match_counts(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Store a query-independent summary and use it to estimate each saved query's match count."""
    inputs = Inputs(spark, data_dir)
    summary = MatchSummary.of(inputs.silver())
    store = Warehouse(spark, warehouse).store("match_summary")
    with store.draft() as draft, setting(
        spark, {"spark.sql.parquet.compression.codec": "zstd"}
    ):
        draft.replace("lexemes", summary.lexemes)
        draft.replace("witnesses", summary.witnesses)
    stored_summary = MatchSummary(draft.table("lexemes"), draft.table("witnesses"))
    return stored_summary.estimate(inputs.query_terms())
