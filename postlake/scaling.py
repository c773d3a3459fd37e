"""Checkpointing, join and ranking utilities for large, skewed tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    NumericType,
    StringType,
    StructField,
)

from postlake.functions.cells import sql_string_literals
from postlake.sources.folders import get_shared_root

BROADCAST_LIMIT_SETTING = "spark.postlake.broadcastBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
MAX_LISTED_KEYS = 2000
KEY_SLOTS = 65_536
STREAM_SALTS = 16
RANKING_SALTS = 256
DEEPEST_SALTED_RANK = 10_000

_BYTES_PER_VALUE = 16


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    get_shared_root(frame.sparkSession)
    return frame.checkpoint()


def checkpoint_with_metrics(
    frame: DataFrame, **stats: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint a DataFrame and compute the given SQL aggregates in the same pass."""
    observation = Observation()
    aggregates = (F.expr(f"{aggregate} AS {name}") for name, aggregate in stats.items())
    return checkpoint(frame.observe(observation, *aggregates)), observation.get


@dataclass(frozen=True)
class MeasuredFrame:
    """A checkpointed DataFrame with measured size statistics, used to choose a join strategy."""

    frame: DataFrame
    rows: int
    column_bytes: Mapping[str, int]
    stats: Mapping[str, Any]

    @property
    def is_small(self) -> bool:
        """Whether the DataFrame fits within the broadcast limit."""
        limit = self.frame.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, None)
        return sum(self.column_bytes.values()) <= int(limit or DEFAULT_BROADCAST_LIMIT)

    def select(self, *columns: str) -> MeasuredFrame:
        sizes = {name: self.column_bytes[name] for name in columns}
        return replace(self, frame=self.frame.select(*columns), column_bytes=sizes)

    def with_column(
        self, name: str, value: Column, like: str | None = None
    ) -> MeasuredFrame:
        """Add a numeric column, or one whose size is bounded by the column named in ``like``."""
        size = self.column_bytes[like] if like else _BYTES_PER_VALUE * self.rows
        sizes = {**self.column_bytes, name: size}
        return replace(
            self, frame=self.frame.withColumn(name, value), column_bytes=sizes
        )

    def join_to(
        self,
        fact_df: DataFrame,
        on: str | Sequence[str],
        how: str = "inner",
        salt_by: str | None = None,
    ) -> DataFrame:
        """Join this DataFrame, as the right side, to the larger ``fact_df``.

        A small DataFrame is broadcast to avoid shuffling ``fact_df``; otherwise both are shuffled.
        If ``fact_df`` may be skewed, set ``salt_by`` to a column that varies within each hot key.
        """
        join_keys = [on] if isinstance(on, str) else list(on)
        if self.is_small:
            return fact_df.join(F.broadcast(self.frame), join_keys, how)
        if salt_by is None:
            return fact_df.join(self.frame, join_keys, how)
        return salted_join(fact_df, self.frame, join_keys, how, salt_by)

    def restrict(
        self, fact_df: DataFrame, *on: str, salt_by: str | None = None
    ) -> DataFrame:
        """Return the rows of ``fact_df`` whose key exists in this DataFrame (a left semi join)."""
        if len(on) == 1 and self._can_list(*on):
            return self.prune(fact_df, *on)
        return self.select(*on).join_to(fact_df, on, "left_semi", salt_by)

    def prune(self, fact_df: DataFrame, key: str) -> DataFrame:
        """Filter ``fact_df`` with an IN list if the keys can be inlined; else return it unchanged.

        A join scans the whole table, whereas a literal predicate is pushed down for file skipping.
        """
        if not self._can_list(key):
            return fact_df
        keys = sorted({value for (value,) in self.frame.select(key).collect()} - {None})
        return fact_df.filter(
            f"{key} IN ({sql_string_literals(keys)})" if keys else "false"
        )

    def _can_list(self, key: str) -> bool:
        is_string = (key, "string") in self.frame.dtypes
        return is_string and self.rows <= MAX_LISTED_KEYS and self.select(key).is_small


def checkpoint_and_measure(frame: DataFrame, **stats: str) -> MeasuredFrame:
    """Checkpoint a DataFrame, computing its size and the given SQL aggregates in the same pass."""
    fields = frame.schema.fields
    payload_sums_sql = ", ".join(f"sum({_payload_size_sql(field)})" for field in fields)
    checkpointed_df, metrics = checkpoint_with_metrics(
        frame, _rows="count(*)", _bytes=f"array({payload_sums_sql})", **stats
    )
    n_rows = metrics.pop("_rows")
    sizes = {
        field.name: (payload_bytes or 0) + _BYTES_PER_VALUE * n_rows
        for field, payload_bytes in zip(fields, metrics.pop("_bytes"))
    }
    return MeasuredFrame(checkpointed_df, n_rows, sizes, metrics)


def _payload_size_sql(field: StructField) -> str:
    data_type = field.dataType
    name = f"`{field.name}`"
    if isinstance(data_type, (StringType, BinaryType)):
        return f"octet_length({name})"
    if isinstance(data_type, AtomicType):
        return "0"
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return f"8L * array_size({name})"
    return f"2L * octet_length(to_json({name}))"


def salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str,
    salt_by: str,
) -> DataFrame:
    """Shuffle join with each hot key of ``fact_df`` salted in proportion to its row count.

    An extra pass counts fact rows in a fixed number of hash buckets. Only lookup rows in skewed
    buckets are replicated. Streams cannot be counted up front, so they use a fixed salt count.
    """
    dtypes = dict(fact_df.dtypes)
    bucket = hash_bucket(
        F.struct(*(F.col(key).cast(dtypes[key]) for key in join_keys)), KEY_SLOTS
    )
    n_salts = (
        F.lit(STREAM_SALTS)
        if fact_df.isStreaming
        else _compute_salt_counts(fact_df, bucket)
    )
    if n_salts is None:
        return fact_df.join(lookup_df, list(join_keys), how)
    salted_df = fact_df.withColumn("_salt", hash_bucket(salt_by, n_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")


def _compute_salt_counts(fact_df: DataFrame, bucket: Column) -> Column | None:
    """Return the salt count for each row's hash bucket, or None if no bucket is skewed.

    A bucket is skewed if it exceeds half an average shuffle partition. At most two buckets per
    partition can do so, which bounds the number of counts collected to the driver.
    """
    max_salts = 2 * get_shuffle_partitions(fact_df)
    top_buckets_sql = (
        f"slice(sort_array(collect_list(struct(count, slot)), false), 1, {max_salts})"
    )
    bucket_counts_df = fact_df.groupBy(bucket.alias("slot")).count()
    total, top_buckets = bucket_counts_df.selectExpr(
        "sum(count)", top_buckets_sql
    ).first()
    salt_counts = {
        b: -(-n * max_salts // total) for n, b in top_buckets if n * max_salts > total
    }
    if not salt_counts:
        return None
    buckets_sql, counts_sql = (
        ", ".join(map(str, values)) for values in zip(*salt_counts.items())
    )
    # Spark map lookups are linear scans, so the isin check skips the lookup for non-skewed rows.
    salt_count_map = F.expr(
        f"map_from_arrays(array({buckets_sql}), array({counts_sql}))"
    )
    return F.when(bucket.isin(*salt_counts), salt_count_map[bucket]).otherwise(1)


def hash_bucket(value: Column | str, n_buckets: Column | int) -> Column:
    """Hash a value into ``[0, n_buckets)``. Deterministic, so task retries assign the same salt."""
    return F.pmod(F.xxhash64(value), F.lit(n_buckets)).cast("int")


def top_k_per_group(
    frame: DataFrame,
    group_cols: Sequence[str],
    score: Column | str,
    tie_break: str,
    k: int,
    rank: str = "rank",
) -> DataFrame:
    """Return each group's top ``k`` rows by score, ranked from 1; lower ``tie_break`` wins ties.

    Avoids sorting a whole group in one task. Up to the window group limit, Spark keeps only ``k``
    rows per group and task before the shuffle; above it, salted subgroups are ranked first. If that
    would still leave too many rows for one task, groups are ranked using range partitioning.
    """
    if k > DEEPEST_SALTED_RANK:
        return rank_by_range_partition(
            frame, group_cols, score, tie_break, rank
        ).filter(f"{rank} <= {k}")

    def select_top_k(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(F.desc(score), tie_break)
        return df.withColumn(rank, F.row_number().over(window)).filter(f"{rank} <= {k}")

    if k > get_window_group_limit(frame):
        frame = select_top_k(frame, *group_cols, hash_bucket(tie_break, RANKING_SALTS))
    return select_top_k(frame, *group_cols)


def rank_by_range_partition(
    frame: DataFrame,
    group_cols: Sequence[str],
    score: Column | str,
    tie_break: str,
    rank: str = "rank",
) -> DataFrame:
    """Rank groups of any size by ranking within range partitions and adding cumulative offsets."""
    sort_cols = (F.desc(score), F.col(tie_break))
    range_keys = [*group_cols, "_range"]
    ranges_df = frame.repartitionByRange(*group_cols, *sort_cols).withColumn(
        "_range", F.spark_partition_id()
    )
    ranges_df = checkpoint(ranges_df)
    row_count = F.count("*")
    offset = (
        F.sum(row_count).over(Window.partitionBy(*group_cols).orderBy("_range"))
        - row_count
    )
    joined_df = null_safe_join(
        ranges_df,
        ranges_df.groupBy(*range_keys).agg(offset.alias("_before")),
        range_keys,
    )
    group_rank = F.col("_before") + F.row_number().over(
        Window.partitionBy(*range_keys).orderBy(*sort_cols)
    )
    return joined_df.withColumn(rank, group_rank.cast("int")).drop("_range", "_before")


def get_window_group_limit(frame: DataFrame) -> int:
    """Return the largest per-group rank limit that Spark applies before the window shuffle."""
    return int(
        frame.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on null-safe equality, so that null keys match each other."""
    renamed_df = right_df.withColumnsRenamed({name: f"_right_{name}" for name in on})
    condition = F.expr(" AND ".join(f"{name} <=> _right_{name}" for name in on))
    return left_df.join(renamed_df, condition, how).drop(
        *(f"_right_{name}" for name in on)
    )


def get_shuffle_partitions(frame: DataFrame) -> int:
    return int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def ensure_min_partitions(frame: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if there are too few partitions to use every core."""
    parallelism = frame.sparkSession.sparkContext.defaultParallelism
    return (
        frame.repartition(parallelism)
        if frame.rdd.getNumPartitions() < parallelism
        else frame
    )
