"""Jobs that build and update the searchable corpus and its inverted index."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.jobs.inputs import CUTOFF, RUN_TIMESTAMP, Inputs, split_at_cutoff
from postlake.operators import lexicon
from postlake.operators.silver import to_silver_posts
from postlake.plans.build import build, load_bronze, refresh_silver
from postlake.plans.embed import read_posts_with_vectors
from postlake.plans.merge import merge_serving
from postlake.plans.warehouse import Warehouse
from postlake.scaling import checkpoint_and_measure
from postlake.schemas import SILVER_COLUMNS
from postlake.sources.store import Snapshot
from postlake.sources.tables import read_table


def build_from_files(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    clock: datetime = RUN_TIMESTAMP,
) -> DataFrame:
    """Build from the uploaded CSV and workbook exports, and return the serving posts."""
    target = Warehouse(spark, warehouse)
    build(target, read_table(spark, data_dir, "post_files"), clock)
    return read_posts_with_vectors(target.serving.snapshot()).selectExpr(
        *SILVER_COLUMNS, "size(lexical) AS n_lexemes", "embedding_text"
    )


def build_searchable_posts(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    clock: datetime = RUN_TIMESTAMP,
) -> DataFrame:
    """Build from the scraped archive, and return the serving posts with their index counts."""
    target = Warehouse(spark, warehouse)
    build(target, read_table(spark, data_dir, "raw_posts"), clock)
    indexed = posts_with_index_counts(target.serving.snapshot())
    return indexed.select(*SILVER_COLUMNS, "n_lexemes", "n_positions")


def build_restart_after_stop(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Test recovery by interrupting a rebuild between silver and serving, then restarting it.

    Returns the final serving posts, each with the source file visible during the interruption.
    """
    target = Warehouse(spark, warehouse)
    raw_posts = read_table(spark, data_dir, "raw_posts")
    initial_batch, _ = split_at_cutoff(raw_posts, "ingested_at", cutoff)
    build(target, initial_batch, RUN_TIMESTAMP)

    load_bronze(target, raw_posts, RUN_TIMESTAMP)
    refresh_silver(target)
    sources_while_stopped = target.serving.table("posts").selectExpr(
        "post_id", "source_file AS source_while_stopped"
    )

    build(target, raw_posts, RUN_TIMESTAMP)
    rebuilt_posts = indexed_posts(target.serving.snapshot()).select(
        *SILVER_COLUMNS, "n_lexemes"
    )
    return rebuilt_posts.join(sources_while_stopped, "post_id", "left")


def lexical_vectors(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return each post's stemmed lexemes and their positions, as stored in the serving layer."""
    inputs = Inputs(spark, data_dir)
    analysed = lexicon.analyse_posts(inputs.silver())
    serving = inputs.served(warehouse, analysed, indexed=False).serving
    return serving.table("posts").select("post_id", "n_tokens", "lexical")


def postings_index(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Store the inverted index and return its postings."""
    return (
        Inputs(spark, data_dir)
        .served(warehouse)
        .serving.table("postings")
        .drop("term_bucket")
    )


def postings_merge_deliveries(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Store the index as of the cutoff, merge in later exports, and return the changed postings."""
    inputs = Inputs(spark, data_dir)
    initial_batch, incremental_batch = split_at_cutoff(
        inputs.bronze(), "ingested_at", cutoff
    )
    target = inputs.served(warehouse, to_silver_posts(initial_batch))
    old_postings = target.serving.table("postings")
    with target.serving.draft() as serving:
        changed_posts = checkpoint_and_measure(
            merge_serving(serving, incremental_batch)
        )
    new_postings = serving.table("postings")
    return lexicon.diff_postings(
        changed_posts.restrict(old_postings, "post_id"),
        changed_posts.restrict(new_postings, "post_id"),
    )


def lexeme_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vocabulary with the frequencies that determine each search term's selectivity."""
    return lexicon.vocabulary(Inputs(spark, data_dir).silver())


def posts_with_index_counts(serving: Snapshot) -> DataFrame:
    """Return all serving posts with ``n_lexemes`` and ``n_positions`` from the stored index.

    Joining all counts to the posts would shuffle their text. Instead, counts from the full index
    are compared by id with counts from each post's lexemes, and only mismatches are joined back.
    """
    posts = lexicon.analyse_posts(serving.table("posts"))
    n_positions = F.size(F.flatten("lexical.positions"))
    expected_counts = F.struct(
        F.size("lexical").alias("n_lexemes"), n_positions.alias("n_positions")
    )
    mismatches = checkpoint_and_measure(
        posts.select("post_id", expected_counts.alias("own"))
        .join(
            lexicon.group_postings_by_post(serving.table("postings")), "post_id", "left"
        )
        .fillna({"n_lexemes": 0, "n_positions": 0})
        .withColumn("listed", F.struct("n_lexemes", "n_positions"))
        .filter("NOT listed <=> own")
        .select("post_id", "listed")
    )
    return (
        mismatches.join_to(posts, "post_id", "left")
        .withColumn("listed", F.coalesce("listed", expected_counts))
        .select(*posts.columns, "listed.*")
    )


def indexed_posts(serving: Snapshot) -> DataFrame:
    """Return all serving posts with their lexemes and positions from the stored index."""
    postings_by_post = lexicon.group_postings_by_post(serving.table("postings"))
    return (
        serving.table("posts")
        .join(postings_by_post, "post_id", "left")
        .fillna({"n_lexemes": 0, "n_positions": 0})
        .withColumn("lexemes", F.coalesce("lexemes", F.array()))
    )
