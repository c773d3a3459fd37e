"""Read folders of uploaded files as rows of ``(path, received_at, content)``.

Every file produces a row, so each is either loaded or rejected. Files that are unreadable or too
large for a single binary value have null content. Locations are literal paths, never globs.
"""

from __future__ import annotations

import codecs
import io
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.scaling import get_shuffle_partitions
from postlake.sources.folders import Folder
from postlake.sources.records import CSV_SUFFIXES
from postlake.sources.sheets import CHUNK_BYTES, has_suffix
from postlake.sources.tables import create_empty_table, require_location

FILE_LIST_SCHEMA = "path string, received_at timestamp_ntz, length bigint"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_CHUNKS_SCHEMA = "path string, received_at timestamp_ntz, place bigint, content binary"
_CSV_GLOB = "*.[cC][sS][vV]"

# File and folder names that Spark's readers treat as hidden and skip.
_HIDDEN_PATH_PATTERN = re.compile(r"/(?:\.|_[^/=]*(?:/|\Z))|\._COPYING_(?:/|\Z)")


def read_uploads(
    spark: SparkSession, location: str, split_above: int = CHUNK_BYTES
) -> DataFrame:
    """Recursively read the files at ``location``, one row per file.

    CSV files over ``split_above`` bytes are instead read in parallel, with no size limit, and
    returned as line-aligned chunks whose order is given by ``place``.
    """
    escaped_path = require_location(spark, location)
    files_df = spark.read.load(escaped_path, "binaryFile", recursiveFileLookup=True)

    # Filters on the metadata column are evaluated during listing, before any file is opened.
    is_large = F.col("_metadata.file_size") > split_above
    unsplit_df = files_df.filter(
        ~is_large | ~has_suffix(CSV_SUFFIXES, "_metadata.file_name")
    )
    text_df = spark.read.text(
        escaped_path, False, "\n", _CSV_GLOB, recursiveFileLookup=True
    )
    lines_df = text_df.filter(is_large).selectExpr(
        "url_decode(replace(_metadata.file_path, '+', '%2B')) AS path",
        _received_at_utc_sql("_metadata.file_modification_time"),
        "_metadata.file_block_start AS place",
        "CAST(value AS BINARY) AS content",
    )
    df = _as_uploads(unsplit_df).unionByName(
        lines_df.mapInArrow(_join_lines, _CHUNKS_SCHEMA), True
    )
    return df.unionByName(
        read_listed_files(overlooked_files(spark, location), split_above)
    )


@dataclass(frozen=True)
class WatchedFolder:
    """A file stream and its source location, used to find the files that the stream skips."""

    stream: DataFrame
    location: str


def watch_uploads(
    spark: SparkSession, location: str, max_files_per_trigger: int = 10_000
) -> WatchedFolder:
    """Stream new files from a folder, one row per file. Files over 2 GB are rejected."""
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    reader = reader.options(
        recursiveFileLookup=True, maxFilesPerTrigger=max_files_per_trigger
    )
    return WatchedFolder(
        _as_uploads(reader.load(require_location(spark, location))), str(location)
    )


def overlooked_files(spark: SparkSession, location: str) -> DataFrame:
    """List the files Spark's readers skip: empty ones and hidden names such as ``_a`` or ``.a``."""
    skipped_files = [
        {"path": file.path, "millis": file.modified_millis, "length": file.size}
        for file in Folder(spark, location).walk()
        if not file.size or _HIDDEN_PATH_PATTERN.search(f"/{file.name}")
    ]
    if not skipped_files:
        return create_empty_table(spark, FILE_LIST_SCHEMA)
    files_df = spark.createDataFrame(pa.Table.from_pylist(skipped_files))
    return files_df.selectExpr(
        "path", _received_at_utc_sql("timestamp_millis(millis)"), "length"
    )


def read_listed_files(files_df: DataFrame, split_above: int = CHUNK_BYTES) -> DataFrame:
    """Read the listed files on the executors, using Arrow's file systems instead of Spark's."""
    max_length = _get_max_binary_length(files_df)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, file in enumerate(batch.to_pylist()):
                metadata = batch.select(["path", "received_at"]).slice(index, 1)
                for offset, content in _read_file_chunks(
                    file["path"], file["length"], split_above, max_length
                ):
                    record = metadata.append_column(
                        "place", pa.array([offset], pa.int64())
                    )
                    yield record.append_column(
                        "content", pa.array([content], pa.binary())
                    )

    if files_df.isEmpty():
        return create_empty_table(files_df.sparkSession, _CHUNKS_SCHEMA)
    return files_df.repartition(get_shuffle_partitions(files_df), "path").mapInArrow(
        read_partition, _CHUNKS_SCHEMA
    )


def read_input(spark: SparkSession, location: str) -> DataFrame:
    """Read a location named ``*.parquet`` as a table and any other as uploaded files."""
    if is_parquet_path(location):
        return spark.read.parquet(require_location(spark, location))
    return read_uploads(spark, location)


def is_parquet_path(location: str) -> bool:
    return str(location).rstrip("/").lower().endswith(".parquet")


def contains_uploads(df: DataFrame) -> bool:
    """Return whether the rows are uploaded files rather than records."""
    return ("content", "binary") in df.dtypes


def _as_uploads(files_df: DataFrame) -> DataFrame:
    within_limit = F.col("length") <= _get_max_binary_length(files_df)
    metadata_cols = ("path", _received_at_utc_sql("modificationTime"))
    oversized_df = files_df.filter(~within_limit).selectExpr(
        *metadata_cols, "binary(NULL) AS content"
    )
    return (
        files_df.filter(within_limit)
        .selectExpr(*metadata_cols, "content")
        .unionByName(oversized_df)
    )


def _get_max_binary_length(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.sources.binaryFile.maxLength"))


def _received_at_utc_sql(timestamp_expr: str) -> str:
    epoch = "TIMESTAMP_NTZ '1970-01-01'"
    return f"timestampadd(MICROSECOND, unix_micros({timestamp_expr}), {epoch}) AS received_at"


def _read_file_chunks(
    path: str, length: int, split_above: int, max_length: int
) -> Iterator[tuple[int | None, bytes | None]]:
    """Yield one ``(place, content)`` row per file, or per line-aligned chunk of a large CSV."""
    should_split = length > split_above and path.lower().endswith(CSV_SUFFIXES)
    if not length or (length > max_length and not should_split):
        yield None, None if length else b""
        return
    try:
        fs, fs_path = FileSystem.from_uri(quote(path, safe="/:"))
        file = fs.open_input_file(fs_path)
    except (OSError, pa.ArrowException):
        yield None, None
        return
    with io.BufferedReader(file) as stream:
        if not should_split:
            yield None, stream.read()
        while chunk := stream.read(split_above) + stream.readline():
            offset = stream.tell() - len(chunk)
            chunk = chunk if offset else chunk.removeprefix(codecs.BOM_UTF8)
            yield offset, chunk.removesuffix(b"\n") + b"\n"


def _join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate each file split's lines into chunks. Relies on tasks reading them in order."""
    previous_split, chunk_index = None, 0
    for batch in batches:
        splits = zip(batch["path"].to_pylist(), batch["place"].to_pylist())
        start = 0
        for split, lines in groupby(splits):
            chunk_index = chunk_index + 1 if split == previous_split else 0
            split_rows = batch.slice(start, sum(1 for _ in lines))
            chunk = split_rows.slice(0, 1).to_pylist()[0]
            chunk["place"] += chunk_index
            chunk["content"] = b"\n".join([*split_rows["content"].to_pylist(), b""])
            yield pa.RecordBatch.from_pylist([chunk], batch.schema)
            previous_split = split
            start = start + split_rows.num_rows
