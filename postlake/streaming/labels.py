"""Streaming jobs for annotation files and label events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postlake.operators.consensus import (
    ITEM_TASK_KEY,
    VOTE_KEY,
    get_latest_votes,
    majority_vote,
)
from postlake.operators.labels import SheetLayout
from postlake.plans.gold import stage_labels
from postlake.plans.warehouse import Warehouse
from postlake.scaling import checkpoint, checkpoint_and_measure
from postlake.sources.store import Transaction, BucketSpec
from postlake.sources.uploads import WatchedFolder
from postlake.streaming.runner import start_file_stream, start_stream


def ingest_label_files(
    warehouse: Warehouse,
    files: DataFrame | WatchedFolder,
    layout: SheetLayout = SheetLayout(),
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append each file to the label log as a separate load, timestamped with its arrival time."""

    def append_batch(txn: Transaction, batch_df: DataFrame) -> None:
        stage_labels(txn, batch_df, layout, F.col("received_at"))

    return start_file_stream(files, warehouse.gold, append_batch, trigger_interval)


def maintain_consensus(
    warehouse: Warehouse, events_df: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Incrementally update ``votes`` and ``consensus`` in the ``consensus`` store.

    Consensus is recomputed only for the items and tasks in each micro-batch.
    """

    def update_consensus(txn: Transaction, batch_df: DataFrame) -> None:
        new_votes = checkpoint_and_measure(get_latest_votes(batch_df))
        votes_df = new_votes.frame
        if txn.has("votes"):
            join_keys = ("item_id", "item_type", "task_name")
            existing_df = txn.lookup(
                "votes", new_votes, *join_keys, salt_by="annotator_id"
            )
            votes_df = checkpoint(get_latest_votes(existing_df.unionByName(votes_df)))
        txn.upsert(
            "votes",
            votes_df,
            VOTE_KEY,
            findable=BucketSpec("item_id", votes_df.count()),
        )
        txn.upsert("consensus", majority_vote(votes_df), ITEM_TASK_KEY)

    return start_stream(
        events_df,
        warehouse.store("consensus"),
        "events",
        update_consensus,
        trigger_interval,
    )
