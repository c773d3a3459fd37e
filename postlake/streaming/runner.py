"""Exactly-once delivery of micro-batches into a store."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from postlake.scaling import checkpoint
from postlake.session import setting
from postlake.sources.folders import ScratchFolder, is_local
from postlake.sources.store import Transaction, Store
from postlake.sources.uploads import (
    FILE_LIST_SCHEMA,
    WatchedFolder,
    read_listed_files,
    overlooked_files,
)

# Without a watermark, state grows with the number of posts, so keep it off the executor heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
REPLAY_BYTES_PER_BATCH = 256 * 1024**3


def start_stream(
    stream_df: DataFrame,
    store: Store,
    name: str,
    apply_batch: Callable[[Transaction, DataFrame], object],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Run ``apply_batch(txn, batch_df)`` on each micro-batch and commit the transaction.

    The batch ID is committed atomically with its changes. If the query stops between that commit
    and Spark's own, the replayed batch is skipped. With a ``trigger_interval`` such as
    ``"1 minute"``, the query keeps running; otherwise it processes the available data and stops.
    """
    progress_key = f"last_batch.{name}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        txn = store.draft()
        last_committed_id = txn.settings.get(progress_key, -1)
        if batch_id < last_committed_id:
            raise RuntimeError(
                f"the checkpoint of stream {name} is older than {store.path}"
            )
        if batch_id == last_committed_id:
            # Stateful operators commit their state only when their output is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        apply_batch(txn, batch_df)
        txn.settings[progress_key] = batch_id
        txn.commit()

    writer = stream_df.writeStream.outputMode("update").foreachBatch(commit_batch)
    configured_writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    with _stream_defaults(stream_df.sparkSession):
        return configured_writer.start(
            checkpointLocation=f"{store.path}/streams/{name}"
        )


def start_file_stream(
    files: DataFrame | WatchedFolder,
    store: Store,
    apply_batch: Callable[[Transaction, DataFrame], object],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Run :func:`start_stream` on uploaded files.

    For a watched folder, each micro-batch also ingests any new files that Spark has skipped.
    """
    if not isinstance(files, WatchedFolder):
        return start_stream(files, store, "files", apply_batch, trigger_interval)

    def apply_with_skipped_files(txn: Transaction, batch_df: DataFrame) -> None:
        processed_df = txn.table("overlooked_files", FILE_LIST_SCHEMA)
        new_df = checkpoint(
            overlooked_files(store.spark, files.location).join(
                processed_df, "path", "anti"
            )
        )
        apply_batch(
            txn,
            batch_df.unionByName(read_listed_files(new_df), allowMissingColumns=True),
        )
        txn.append("overlooked_files", new_df)

    return start_stream(
        files.stream, store, "files", apply_with_skipped_files, trigger_interval
    )


def replay(
    df: DataFrame, start_query: Callable[[DataFrame], StreamingQuery], n_splits: int = 2
) -> None:
    """Replay all rows of a stored table through a streaming job, as in a backfill.

    The rows are split at random and written to a staging folder one split at a time. The job
    stops after each split and restarts from its checkpoint for the next.
    """
    spark = df.sparkSession
    staging_path = ScratchFolder(spark, "inbox").path
    reader = spark.readStream.schema(df.schema)
    reader = reader.option("maxBytesPerTrigger", REPLAY_BYTES_PER_BATCH)
    for split_df in df.randomSplit([1.0] * n_splits, seed=0):
        split_df.write.mode("append").parquet(staging_path)
        start_query(reader.parquet(staging_path)).awaitTermination()


def _stream_defaults(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily apply defaults for unset session configs, which a query copies on startup."""
    defaults = dict(ROCKSDB_STATE_SETTINGS)
    if is_local(spark):
        # Spark never coalesces state partitions, and the default 200 would overload one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset = {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }
    return setting(spark, unset)
