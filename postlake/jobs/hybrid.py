"""Hybrid search jobs, plus ranking evaluation and tuning based on relevance grades."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.functions.cells import utc_timestamp_literal
from postlake.jobs.inputs import CUTOFF, RUN_TIMESTAMP, Inputs, split_at_cutoff
from postlake.operators import ranking, reranker, search_reports
from postlake.operators.labels import SheetLayout
from postlake.operators.ranking import DEFAULT_BM25_WEIGHT, DEFAULT_TOP_K
from postlake.plans import search
from postlake.plans.build import build
from postlake.plans.commands import Settings, run_command
from postlake.plans.embed import upsert_vectors, embed
from postlake.plans.merge import merge_serving
from postlake.plans.warehouse import Warehouse
from postlake.scaling import checkpoint, checkpoint_and_measure


def hybrid_search(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    top_k: int = DEFAULT_TOP_K,
    bm25_weight: float = DEFAULT_BM25_WEIGHT,
) -> DataFrame:
    """Run every saved query against the stored posts, index and vectors."""
    inputs = Inputs(spark, data_dir)
    target = ensure_searchable_warehouse(inputs, warehouse)
    queries = inputs.table("search_queries")
    return search.search(target, queries, inputs.encoder(), top_k, bm25_weight)


def hybrid_search_one_query(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    text: str = "garden soil",
    top_k: int = 10,
) -> DataFrame:
    """Run a single ad hoc query against the stored posts, index and vectors."""
    inputs = Inputs(spark, data_dir)
    return search.search_text(
        ensure_searchable_warehouse(inputs, warehouse), text, inputs.encoder(), top_k
    )


def hybrid_search_requests(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Run each logged request with its own settings, storing rejected requests with a reason."""
    inputs = Inputs(spark, data_dir)
    target = ensure_searchable_warehouse(inputs, warehouse)
    encoder = inputs.encoder()
    with target.store("requests").draft() as draft:
        corpus = search.open_corpus(target, encoder)
        search.record_answers(draft, corpus, inputs.table("search_requests"), encoder)
    return draft.table("answers")


def ensure_searchable_warehouse(inputs: Inputs, location: str | None) -> Warehouse:
    """Return the warehouse to search, populating its serving layer if needed.

    Silver posts, their index and the input vectors are loaded only if it serves no posts yet.
    """
    warehouse = Warehouse(inputs.spark, location)
    if not warehouse.is_serving():
        upsert_vectors(inputs.served(warehouse.location), inputs.table("post_vectors"))
    return warehouse


def build_embed_search(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Run the quick start: build from raw rows, then embed and run saved queries with one model."""
    inputs = Inputs(spark, data_dir)
    target = Warehouse(spark, warehouse)
    encoder = inputs.encoder()
    build(target, inputs.table("raw_posts"), RUN_TIMESTAMP)
    embed(target, encoder, RUN_TIMESTAMP)
    return search.search(target, inputs.table("search_queries"), encoder)


def search_after_merge(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    delivery_starts: Sequence[datetime] = (CUTOFF, datetime(2024, 5, 1)),
) -> DataFrame:
    """Build and embed the initial load, then merge each incremental batch and rerun the search.

    The results for each ``delivery`` match a full rebuild from all rows ingested up to that point.
    """
    inputs = Inputs(spark, data_dir)
    target = Warehouse(spark, warehouse)
    encoder = inputs.encoder()
    queries = inputs.table("search_queries")
    initial_posts, _ = split_at_cutoff(
        inputs.table("raw_posts"), "ingested_at", delivery_starts[0]
    )
    build(target, initial_posts, RUN_TIMESTAMP)
    embed(target, encoder, RUN_TIMESTAMP)
    batch_results = []
    for batch_number, (start, end) in enumerate(
        pairwise([*delivery_starts, None]), start=1
    ):
        _, remaining_posts = split_at_cutoff(inputs.bronze(), "ingested_at", start)
        batch = (
            split_at_cutoff(remaining_posts, "ingested_at", end)[0]
            if end
            else remaining_posts
        )
        with target.serving.draft() as serving:
            merge_serving(serving, batch, encoder, RUN_TIMESTAMP)
        results = search.search(target, queries, encoder)
        batch_results.append(results.select(F.lit(batch_number).alias("delivery"), "*"))
    return reduce(DataFrame.unionByName, batch_results)


def run_commands_layer_counts(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    commands: tuple[str, ...] = (
        "build",
        "search",
        "embed",
        "search",
        "gold",
        "build",
        "search",
    ),
) -> DataFrame:
    """Run the named commands on one warehouse and return row counts per layer after each."""
    target = Warehouse(spark, warehouse)
    settings = Settings(
        warehouse=target.location,
        posts=f"{data_dir}/raw_posts.parquet",
        model=f"{data_dir}/token_vectors.parquet",
        queries=f"{data_dir}/search_queries.parquet",
        labels=f"{data_dir}/label_sheet.parquet",
        layout=SheetLayout(annotator_column="annotator"),
        clock=RUN_TIMESTAMP,
    )
    steps = []
    for step, command in enumerate(commands, start=1):
        result = run_command(spark, command, settings)
        n_results = result.count() if command == "search" else None
        layer_counts = target.layer_counts()
        steps.append(
            {"step": step, "command": command, **layer_counts, "result_rows": n_results}
        )
    counts_ddl = ", ".join(f"{name} bigint" for name in list(steps[0])[2:])
    return spark.createDataFrame(
        pa.Table.from_pylist(steps), f"step int, command string, {counts_ddl}"
    )


def candidate_scores(
    spark: SparkSession, data_dir: str, bm25_weight: float = DEFAULT_BM25_WEIGHT
) -> DataFrame:
    """Return the raw, normalised and fused scores of each saved query's candidates."""
    candidates = Inputs(spark, data_dir).candidates()
    return ranking.fuse_scores(candidates.scores, bm25_weight).drop("candidate_rank")


def search_quality_by_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute nDCG against relevance grades for fusion weights from cosine-only to keyword-only."""
    inputs = Inputs(spark, data_dir)
    gains = search_reports.gains(inputs.grades())
    return search_reports.evaluate_quality_by_weight(inputs.candidates().scores, gains)


def results_to_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grading pool: ungraded results and their weight in the quality metrics."""
    inputs = Inputs(spark, data_dir)
    gains = search_reports.gains(inputs.grades())
    return search_reports.build_grading_pool(inputs.candidates().scores, gains)


def learn_fusion_weight(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Tune the keyword weight on grades before the cutoff and evaluate it on the rest.

    The best weight is saved as the warehouse default. Ties go to the weight closest to the
    built-in default.
    """
    inputs = Inputs(spark, data_dir)
    is_train = (F.col("graded_at") < utc_timestamp_literal(cutoff)).alias("trains")
    gains = search_reports.gains(inputs.grades(), is_train)
    mean_ndcg = (
        search_reports.evaluate_quality_by_weight(inputs.candidates().scores, gains)
        .groupBy("weight_percent")
        .agg(
            F.expr("avg(ndcg) FILTER (WHERE trains) AS train_ndcg"),
            F.expr("avg(ndcg) FILTER (WHERE NOT trains) AS test_ndcg"),
        )
    )
    distance = f"abs(weight_percent - {round(100 * DEFAULT_BM25_WEIGHT)})"
    grid = checkpoint_and_measure(
        spark.range(1)
        .select(search_reports.explode_weights())
        .join(mean_ndcg, "weight_percent", "left"),
        chosen=f"min_by(weight_percent, (-rint(train_ndcg * 1e9), {distance}, weight_percent))",
    )
    search.store_default_weight(Warehouse(spark, warehouse), grid.stats["chosen"] / 100)
    return grid.frame.withColumn(
        "chosen", F.col("weight_percent") == grid.stats["chosen"]
    )


def learned_reranker(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Train a reranker on grades before the cutoff and rank candidates by predicted grade."""
    inputs = Inputs(spark, data_dir)
    candidates = inputs.candidates()
    fused_scores = ranking.fuse_scores(candidates.scores)
    posts = inputs.silver_among(candidates.post_ids)
    train_grades, _ = split_at_cutoff(inputs.grades(), "graded_at", cutoff)
    features = checkpoint(
        reranker.add_feature_inputs(fused_scores, posts, inputs.query_terms())
        .join(search_reports.gains(train_grades), ["query_id", "post_id"], "left")
        .withColumn("in_training", F.col("gain").isNotNull())
    )
    with Warehouse(spark, warehouse).models.draft() as models:
        models.settings["reranker"] = reranker.fit(features.filter("in_training"))
    return reranker.rerank(features, models.settings["reranker"]).select(
        "query_id", "post_id", "hybrid", "in_training", "predicted_grade", "rank"
    )
