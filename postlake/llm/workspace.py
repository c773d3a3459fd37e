"""Storage for an operator's intermediate tables, in a scratch directory shared by all executors."""

from __future__ import annotations

import itertools
import json
from contextlib import AbstractContextManager
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from postlake.session import setting
from postlake.sources.folders import ScratchFolder

_STEP_SETTINGS = {
    # Once a step's table is written, its shuffle files are no longer needed.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split skewed join keys across tasks even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

# monotonically_increasing_id() stores the partition id above this many low-order bits.
_ROW_BITS = 33


class Workspace:
    """Checkpoints each step to Parquet, so executor loss recomputes at most part of one step.

    When used as a context manager, it deletes its tables on exit.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self._folder = ScratchFolder(spark, purpose)
        self._steps = itertools.count()

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_: object) -> None:
        self._folder.remove()

    def step(self) -> AbstractContextManager[None]:
        """Return a context manager that applies the Spark settings for writing a step."""
        return setting(self.spark, _STEP_SETTINGS)

    def save(self, df: DataFrame) -> DataFrame:
        """Materialise a DataFrame to Parquet and return a DataFrame that reads it back."""
        path = f"{self._folder.path}/step-{next(self._steps)}"
        with self.step():
            df.write.parquet(path, compression="zstd")
        return self.spark.read.schema(df.schema).parquet(path)

    def save_observing(self, df: DataFrame, agg_expr: str) -> tuple[DataFrame, Any]:
        """Save a DataFrame and compute one SQL aggregate over it in the same pass."""
        observation = Observation()
        saved_df = self.save(df.observe(observation, F.expr(agg_expr).alias("value")))
        return saved_df, observation.get["value"]

    def save_numbered(
        self, sorted_df: DataFrame, index_col: str
    ) -> tuple[DataFrame, int]:
        """Save a globally sorted DataFrame and add a consecutive, zero-based row index.

        Also returns the row count. Only one count per partition is collected to the driver.
        """
        saved_df = self.save(
            sorted_df.withColumn(index_col, F.monotonically_increasing_id())
        )
        partition_id = F.shiftright(index_col, _ROW_BITS).cast("int")
        partition_sizes = dict(saved_df.groupBy(partition_id).count().collect())
        ordered_sizes = (
            partition_sizes.get(i, 0)
            for i in range(max(partition_sizes, default=0) + 1)
        )
        offsets = list(itertools.accumulate(ordered_sizes, initial=0))
        offset = F.from_json(F.lit(json.dumps(offsets)), "array<long>")[partition_id]
        return (
            saved_df.withColumn(
                index_col, offset + F.col(index_col) % (1 << _ROW_BITS)
            ),
            offsets[-1],
        )


def persist_result(df: DataFrame, purpose: str) -> DataFrame:
    """Persist a DataFrame that backs a returned result for the lifetime of the application."""
    return Workspace(df.sparkSession, purpose).save(df)
