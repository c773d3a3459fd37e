"""Parquet tables with atomic multi-table commits.

Plain Parquet has no transactions, so data files are immutable. Every write goes to a new folder,
and a small versioned manifest then lists the folders that make up each table. A job that fails
before publishing its manifest has no visible effect, and readers get snapshot isolation.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import asdict, dataclass, field
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postlake.scaling import MeasuredFrame
from postlake.session import setting
from postlake.sources.folders import Folder, escape_glob
from postlake.sources.tables import create_empty_table

MAX_PARTS = 16
BUCKET_ROWS_SETTING = "spark.postlake.rowsPerBucket"
DEFAULT_BUCKET_ROWS = 250_000
MAX_KEY_BUCKETS = 65_536
MAX_FILES_PER_TASK = 32

_KEY_BUCKET = "key_bucket"
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

# Bloom filters let point lookups by post ID skip row groups that contain no matches.
_POST_ID_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.enabled#post_id": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
}


class MissingTableError(LookupError):
    """Raised when a required table has not been written by an upstream step."""


@dataclass
class Part:
    """The output folder of one write. ``replaces`` is a folder of keys whose older rows are stale.

    If ``bucketed_by`` is set, the folder is split into ``buckets`` subfolders by hashing that
    column with the SQL function ``hashed_with``.
    """

    folder: str
    rows: int
    replaces: str | None = None
    bucketed_by: str | None = None
    buckets: int = 1
    hashed_with: str = "xxhash64"

    def bucket(self) -> Column:
        key_hash = F.call_function(self.hashed_with, F.col(self.bucketed_by))
        return F.pmod(key_hash, F.lit(self.buckets)).cast("int")


class BucketSpec(NamedTuple):
    """Hash bucketing on ``column`` for :meth:`Snapshot.lookup`, sized for about ``rows`` rows.

    Set ``grouped`` to skip the shuffle when the rows come from an aggregation or join on that
    column, or from a table bucketed by it. Setting it incorrectly only produces more files.
    """

    column: str
    rows: int
    grouped: bool = False

    def buckets(self, spark: SparkSession) -> int:
        """Return the bucket count.

        It is a power of two, so a key's bucket in the largest part determines its bucket in all
        other parts.
        """
        rows_per_bucket = int(
            spark.conf.get(BUCKET_ROWS_SETTING, None) or DEFAULT_BUCKET_ROWS
        )
        return min(1 << (self.rows // rows_per_bucket).bit_length(), MAX_KEY_BUCKETS)

    def aligned(self, spark: SparkSession) -> AbstractContextManager[None]:
        """Return a context in which each partition of a shuffle on the column maps to one bucket.

        Scans are split just as finely, so each task can sort its input in memory.
        """
        buckets = self.buckets(spark)
        cores = spark.sparkContext.defaultParallelism
        if buckets == 1:
            return nullcontext()
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        splits = int(spark.conf.get("spark.sql.files.minPartitionNum", None) or cores)
        overrides = {
            "spark.sql.shuffle.partitions": str(-(-partitions // buckets) * buckets),
            "spark.sql.files.minPartitionNum": str(max(splits, 2 * buckets)),
        }
        return setting(spark, overrides)


class PartitionSpec(NamedTuple):
    """Partitioning on a column of ``n_values`` distinct values, with files sorted by another."""

    column: str
    n_values: int
    sort_by: str

    def arrange(self, rows: DataFrame) -> DataFrame:
        # Rebalancing splits skewed partitions and coalesces small ones. Extra shuffle partitions
        # reduce hash collisions between values.
        rebalanced_df = rows.hint("rebalance", 8 * self.n_values, self.column)
        return rebalanced_df.sortWithinPartitions(self.column, self.sort_by)


@dataclass
class Table:
    schema: dict
    layout: PartitionSpec | None = None
    key: Sequence[str] = ()
    parts: list[Part] = field(default_factory=list)
    found_by: str | None = None

    @classmethod
    def from_json(cls, layout: list | None, parts: list, **kwargs) -> Table:
        return cls(
            layout=layout and PartitionSpec(*layout),
            parts=[Part(**p) for p in parts],
            **kwargs,
        )


class Snapshot:
    """A point-in-time view of a store's tables and settings, loaded from its latest manifest."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._manifests = Folder(spark, f"{path}/manifests")
        latest = self._manifests.last_name("*.json")
        manifest = json.loads(self._manifests.read(latest)) if latest else {}
        self.version: int = manifest.get("version", 0)
        self.settings: dict = manifest.get("settings", {})
        self._files: dict[str, str] = manifest.get("files", {})
        self._tables = {
            name: Table.from_json(**table)
            for name, table in manifest.get("tables", {}).items()
        }

    def has(self, name: str) -> bool:
        return name in self._tables

    def table(
        self, name: str, fallback_schema: StructType | str | None = None
    ) -> DataFrame:
        """Read a table. If ``fallback_schema`` is given, a missing table is read as empty."""
        if self.has(name):
            return self._read(self._tables[name], self._tables[name].parts)
        if fallback_schema is None:
            raise MissingTableError(f"{self.path} has no table {name!r} yet")
        return create_empty_table(self.spark, fallback_schema)

    def lookup(
        self,
        name: str,
        lookup_keys: MeasuredFrame,
        *on: str,
        salt_by: str | None = None,
    ) -> DataFrame:
        """Return the rows whose key is in ``lookup_keys``, which must have the same key types.

        Parts bucketed by the first key column are pruned to the buckets of the requested keys.
        """
        if not self.has(name):
            return self.table(name)
        table = self._tables[name]
        bucketed_parts = [part for part in table.parts if part.bucketed_by == on[0]]
        buckets = {}
        for hash_function in {part.hashed_with for part in bucketed_parts}:
            parts = [
                part for part in bucketed_parts if part.hashed_with == hash_function
            ]
            buckets_df = lookup_keys.frame.select(
                max(parts, key=lambda part: part.buckets).bucket()
            )
            bucket_ids = [bucket for (bucket,) in buckets_df.distinct().collect()]
            buckets |= {
                part.folder: {b % part.buckets for b in bucket_ids} for part in parts
            }
        return self._read(
            table,
            table.parts,
            buckets,
            lambda rows: lookup_keys.restrict(rows, *on, salt_by=salt_by),
        )

    def count(self, name: str) -> int:
        """Return a table's row count, or 0 if it is missing. Only upserted tables need a scan."""
        parts = self._tables[name].parts if self.has(name) else []
        if any(part.replaces for part in parts[1:]):
            return self.table(name).count()
        return sum(part.rows for part in parts)

    def findable_like(
        self, name: str, column: str, grouped: bool = False
    ) -> BucketSpec:
        """Return a bucket spec sized for the rows written to a table, including superseded ones."""
        parts = self._tables[name].parts if self.has(name) else []
        return BucketSpec(column, sum(part.rows for part in parts), grouped)

    def files(self, name: str) -> str:
        """Return the path that :meth:`Transaction.replace_files` last allocated for ``name``."""
        return f"{self.path}/{self._files[name]}"

    def folders(self) -> set[str]:
        """Return the referenced folders under ``data``. A retention job may remove the others."""
        parts = [part for table in self._tables.values() for part in table.parts]
        names = {
            name for part in parts for name in (part.folder, part.replaces) if name
        }
        return {f"{self.path}/{name}" for name in (*names, *self._files.values())}

    def _scan(
        self, table: Table, folder: str, buckets: set[int] | None = None
    ) -> DataFrame:
        schema = StructType.fromJson(table.schema)
        path = escape_glob(f"{self.path}/{folder}")
        if not any(part.folder == folder and part.bucketed_by for part in table.parts):
            return self.spark.read.schema(schema).parquet(path)
        df = self.spark.read.schema(schema.add(_KEY_BUCKET, "integer")).parquet(path)
        if buckets is not None:
            df = df.filter(
                f"{_KEY_BUCKET} IN ({', '.join(map(str, [-1, *sorted(buckets)]))})"
            )
        return df.drop(_KEY_BUCKET)

    def _stack(
        self,
        table: Table,
        folders: dict[int, str],
        buckets: dict[str, set[int]] | None = None,
    ) -> DataFrame:
        scans = (
            self._scan(table, folder, (buckets or {}).get(folder)).withColumn(
                "_part", F.lit(i)
            )
            for i, folder in folders.items()
        )
        return reduce(DataFrame.unionByName, scans)

    def _read(
        self,
        table: Table,
        parts: list[Part],
        buckets: dict[str, set[int]] | None = None,
        key_filter: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        """Merge parts on read, after pruning to ``buckets`` and applying ``key_filter``."""
        if not parts:
            return create_empty_table(self.spark, StructType.fromJson(table.schema))
        folders = [(i, part.folder) for i, part in enumerate(parts)]
        key_folders = {
            i: part.replaces for i, part in enumerate(parts) if i and part.replaces
        }
        # Rows from the last upsert onward cannot be superseded, so they skip the anti join.
        last_upsert = max(key_folders, default=0)
        df = key_filter(self._stack(table, dict(folders[last_upsert:]), buckets))
        if key_folders:
            earlier_df = key_filter(
                self._stack(table, dict(folders[:last_upsert]), buckets)
            )
            later_df = key_filter(self._stack(table, key_folders, buckets)).select(
                *table.key, "_part"
            )
            key_condition = " AND ".join(
                f"earlier.{name} <=> later.{name}" for name in table.key
            )
            is_stale = F.expr(f"{key_condition} AND earlier._part < later._part")
            live_df = earlier_df.alias("earlier").join(
                later_df.alias("later"), is_stale, "left_anti"
            )
            df = live_df.unionByName(df)
        return df.drop("_part")


class Transaction(Snapshot):
    """A snapshot plus staged changes, visible only to this transaction until :meth:`commit`.

    As a context manager, it commits when the block exits without an exception.
    """

    def __enter__(self) -> Transaction:
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        if exc_type is None:
            self.commit()

    def commit(self) -> None:
        """Publish all changes atomically. Fails if a concurrent writer has committed first."""
        manifest = {
            "version": self.version + 1,
            "settings": self.settings,
            "files": self._files,
            "tables": {name: asdict(table) for name, table in self._tables.items()},
        }
        self._manifests.publish(
            f"{self.version + 1:012d}.json", json.dumps(manifest).encode()
        )
        self.version += 1

    def clear(self) -> None:
        """Drop all tables from the next snapshot without deleting any files."""
        self._tables = {}

    def replace(
        self,
        name: str,
        rows: DataFrame,
        layout: PartitionSpec | None = None,
        findable: BucketSpec | None = None,
    ) -> int:
        """Overwrite a table with ``rows`` and return the number of rows written."""
        self._tables[name] = Table(rows.schema.jsonValue(), layout)
        return self.append(name, rows, findable)

    def append(
        self, name: str, rows: DataFrame, findable: BucketSpec | None = None
    ) -> int:
        """Append to a table, creating it if needed, and return the number of rows written."""
        table = self._tables.setdefault(name, Table(rows.schema.jsonValue()))
        part = self._write(name, table, rows, findable)
        if part.rows:
            self._add(name, table, part)
        return part.rows

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str],
        keys: DataFrame | None = None,
        findable: BucketSpec | None = None,
    ) -> int:
        """Upsert ``rows``, superseding all existing rows with the same key.

        Only the new rows are written. Pass ``keys`` to also delete keys that have no replacement
        rows; it must then contain every changed key.
        """
        table = self._tables.setdefault(name, Table(rows.schema.jsonValue()))
        table.key = list(key)
        part = self._write(name, table, rows, findable)
        part.replaces = (
            part.folder if keys is None else self._write_keys(name, table, keys)
        )
        if part.rows or keys is not None:
            self._add(name, table, part)
        return part.rows

    def replace_files(self, name: str) -> str:
        """Point ``name`` at a new folder and return its path. The caller may write any format."""
        self._files[name] = _new_data_path(name)
        return self.files(name)

    def _write(
        self, name: str, table: Table, rows: DataFrame, findable: BucketSpec | None
    ) -> Part:
        part = Part(_new_data_path(name), 0)
        layout = table.layout
        observation = Observation()
        if findable:
            table.found_by = findable.column
            if (buckets := findable.buckets(self.spark)) > 1:
                # Use the same hash function as Spark's shuffle partitioning.
                part.bucketed_by, part.buckets, part.hashed_with = (
                    findable.column,
                    buckets,
                    "hash",
                )
                layout = PartitionSpec(_KEY_BUCKET, buckets, sort_by=findable.column)
        rows = rows.to(StructType.fromJson(table.schema).toNullable())
        if part.bucketed_by:
            rows = rows.withColumn(_KEY_BUCKET, part.bucket())
        spark = rows.sparkSession
        conf_context = nullcontext()
        if part.bucketed_by and findable.grouped:
            rows = rows.sortWithinPartitions(layout.column, layout.sort_by)
            conf_context = findable.aligned(spark)
        elif table.layout and layout.n_values <= MAX_FILES_PER_TASK:
            # With so few partitions, each task can write a file to all of them and avoid a shuffle.
            rows = rows.sortWithinPartitions(layout.sort_by)
            conf_context = setting(
                spark, {_OPEN_FILES_SETTING: str(MAX_FILES_PER_TASK + 1)}
            )
        elif layout:
            rows = layout.arrange(rows)
        writer = rows.observe(observation, F.expr("count(*) AS n_rows")).write
        writer = writer.partitionBy(layout.column) if layout else writer
        writer = (
            writer if table.layout else writer.options(**_POST_ID_BLOOM_FILTER_OPTIONS)
        )
        with conf_context:
            writer.parquet(f"{self.path}/{part.folder}", compression="zstd")
        part.rows = observation.get["n_rows"]
        return part

    def _write_keys(self, name: str, table: Table, keys: DataFrame) -> str:
        folder = _new_data_path(name)
        keys.select(*table.key).write.parquet(f"{self.path}/{folder}")
        return folder

    def _add(self, name: str, table: Table, part: Part) -> None:
        table.parts.append(part)
        if len(table.parts) > MAX_PARTS:
            self._compact(name, table)

    def _compact(self, name: str, table: Table) -> None:
        """Compact the newest parts into one, skipping older parts that are much larger."""
        parts, start = table.parts, len(table.parts) - 2
        while start and parts[start - 1].rows <= 2 * sum(
            part.rows for part in parts[start:]
        ):
            start -= 1
        df = self._read(table, parts[start:])
        n_rows = sum(part.rows for part in parts[start:])
        bucket_spec = BucketSpec(table.found_by, n_rows) if table.found_by else None
        compacted = self._write(name, table, df.hint("rebalance"), bucket_spec)
        key_folders = {
            i: part.replaces for i, part in enumerate(parts[start:]) if part.replaces
        }
        if start and key_folders:
            keys = self._stack(table, key_folders).select(*table.key).distinct()
            compacted.replaces = self._write_keys(name, table, keys)
        table.parts = [*parts[:start], compacted]


@dataclass(frozen=True)
class Store:
    """A folder of tables that supports a single writer and concurrent readers."""

    spark: SparkSession
    path: str

    def snapshot(self) -> Snapshot:
        return Snapshot(self.spark, self.path)

    def draft(self) -> Transaction:
        return Transaction(self.spark, self.path)

    def table(
        self, name: str, fallback_schema: StructType | str | None = None
    ) -> DataFrame:
        return self.snapshot().table(name, fallback_schema)

    def save(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite one table, commit, and return a DataFrame over the stored data."""
        with self.draft() as txn:
            txn.replace(name, rows)
        return txn.table(name)


def _new_data_path(name: str) -> str:
    return f"data/{name}-{uuid.uuid4().hex}"
