"""Decode uploaded CSV files and workbooks into string rows, using each file's own header.

Uploads need per-file headers and whole-file rejection, neither of which Spark's CSV reader
supports. Files are instead decoded in parallel into blocks of rows. Header-dependent expressions
are then evaluated once per block, and rows never need to be joined back to their file's metadata.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from postlake.functions.cells import MISSING_MARKERS
from postlake.scaling import (
    checkpoint,
    checkpoint_and_measure,
    checkpoint_with_metrics,
    ensure_min_partitions,
)
from postlake.sources.csv_pieces import regroup_records
from postlake.sources.records import CSV_SUFFIXES, ROWS_TYPE, read_sheet

CHUNK_BYTES = 8 * 1024 * 1024

_BLOCK_METADATA_SCHEMA = pa.schema(
    [
        ("path", pa.string()),
        ("received_at", pa.timestamp("us")),
        ("problem", pa.string()),
        ("reason", pa.string()),
        ("header", pa.list_(pa.string())),
        ("n_rows", pa.int64()),
        ("is_first", pa.bool_()),
        ("place", pa.int64()),
        ("piece", pa.binary()),
    ]
)


def decode_sheets(
    files_df: DataFrame,
    missing_markers: Sequence[str] = MISSING_MARKERS,
    piece_bytes: int = CHUNK_BYTES,
    with_rows: bool = True,
) -> DataFrame:
    """Decode ``(path, received_at, content)`` rows into checkpointed blocks of sheet rows.

    Every block carries its file's ``header`` and ``n_rows``, and ``rows`` of ``(row_no, cells)``
    with one cell per header column. Every file has one block with ``is_first`` set. If the file is
    ``unsupported`` or ``unreadable``, it has no rows, and ``problem`` and ``reason`` explain why.

    A CSV file larger than ``piece_bytes`` is split into chunks and decoded in parallel. It may also
    arrive pre-split at line boundaries, as several rows ordered by ``place``. If ``with_rows`` is
    false, files are still fully validated and counted, but their rows are discarded.
    """
    null_markers = frozenset(missing_markers)

    def decode(file: dict, content: bytes | None) -> Iterator[pa.RecordBatch]:
        metadata, blocks = read_sheet(file["path"], content, null_markers)
        for block_index, rows in enumerate(blocks if with_rows and blocks else [None]):
            yield _build_block({**file, **metadata, "is_first": block_index == 0}, rows)

    def decode_or_split(file: dict, content: bytes | None) -> Iterator[pa.RecordBatch]:
        if file["place"] is not None:
            yield _build_block({**file, "piece": content})
        elif len(content or b"") > piece_bytes and file["path"].lower().endswith(
            CSV_SUFFIXES
        ):
            for offset, chunk in _split_at_line_boundaries(content, piece_bytes):
                yield _build_block({**file, "place": offset, "piece": chunk})
        else:
            yield from decode(file, content)

    offset_sql = "place" if "place" in files_df.columns else "bigint(NULL) AS place"
    uploads_df = ensure_min_partitions(
        files_df.selectExpr("path", "received_at", offset_sql, "content")
    )
    blocks_df, metrics = checkpoint_with_metrics(
        _map_files(uploads_df, decode_or_split), n_pieces="count(piece)"
    )
    sheets_df = blocks_df.where("piece IS NULL")
    if metrics["n_pieces"]:
        chunks_df = blocks_df.where("piece IS NOT NULL").select(
            "path", "received_at", "place", "piece"
        )
        aligned_df = regroup_records(chunks_df.repartition("path", "place"))
        decoded_df = _map_files(
            aligned_df.withColumnRenamed("piece", "content"), decode
        )
        sheets_df = sheets_df.unionByName(_merge_decoded_chunks(checkpoint(decoded_df)))
    return sheets_df.drop("place", "piece")


def get_sheet_metadata(sheets_df: DataFrame) -> DataFrame:
    """Return one metadata row per file, without its data rows."""
    return sheets_df.where("is_first").drop("is_first", "rows")


def explode_sheet_rows(sheets_df: DataFrame) -> DataFrame:
    """Explode blocks into one row per record, with ``row_no``, ``cells`` and the block's columns."""
    return sheets_df.select("*", F.inline("rows")).drop("is_first", "rows")


def has_suffix(suffixes: Sequence[str], path_col: str = "path") -> Column:
    """Check whether a file's path ends with one of the suffixes, ignoring case."""
    return F.col(path_col).rlike(rf"(?i)(?:{'|'.join(map(re.escape, suffixes))})\z")


def fail_on_rejected_files(rejected_df: DataFrame) -> None:
    """Raise a ``ValueError`` listing up to three rejected files, if there are any."""
    if examples := rejected_df.selectExpr(
        "concat_ws(': ', path, status, reason) AS text"
    ).take(3):
        raise ValueError(
            f"nothing could be loaded; {'; '.join(row.text for row in examples)}"
        )


def _merge_decoded_chunks(blocks_df: DataFrame) -> DataFrame:
    """Merge each file's decoded chunks into a sheet with one status and continuous row numbers."""
    file_window = Window.partitionBy("path")
    metadata_df = blocks_df.where("is_first").select(
        "path",
        "place",
        F.max("problem").over(file_window).alias("problem"),
        F.max("reason").over(file_window).alias("reason"),
        F.sum("n_rows").over(file_window).alias("n_rows"),
        (F.sum("n_rows").over(file_window.orderBy("place")) - F.col("n_rows")).alias(
            "rows_before"
        ),
        F.min("place").over(file_window).alias("first_place"),
    )
    renumber_sql = (
        "transform(rows, row -> struct(row.row_no + rows_before AS row_no, row.cells))"
    )
    content_exprs = {"header": "header", "n_rows": "n_rows", "rows": renumber_sql}
    return (
        checkpoint_and_measure(metadata_df)
        .join_to(blocks_df.drop("problem", "reason", "n_rows"), ["path", "place"])
        .withColumn("is_first", F.expr("is_first AND place = first_place"))
        .where("problem IS NULL OR is_first")
        .withColumns(
            {
                name: F.expr(f"IF(problem IS NULL, {sql}, NULL)")
                for name, sql in content_exprs.items()
            }
        )
        .drop("rows_before", "first_place")
    )


def _map_files(
    files_df: DataFrame, to_blocks: Callable[[dict, bytes], Iterator]
) -> DataFrame:
    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index in range(batch.num_rows):
                file = batch.slice(index, 1).to_pylist()[0]
                yield from to_blocks(file, file.pop("content"))

    schema = _BLOCK_METADATA_SCHEMA.append(pa.field("rows", ROWS_TYPE))
    return files_df.mapInArrow(
        process_batches, from_arrow_schema(schema, prefer_timestamp_ntz=True)
    )


def _build_block(metadata: dict, rows: pa.Array | None = None) -> pa.RecordBatch:
    metadata_batch = pa.RecordBatch.from_pylist([metadata], _BLOCK_METADATA_SCHEMA)
    return metadata_batch.append_column(
        "rows", pa.nulls(1, ROWS_TYPE) if rows is None else rows
    )


def _split_at_line_boundaries(
    content: bytes, chunk_bytes: int
) -> Iterator[tuple[int, bytes]]:
    start = len(codecs.BOM_UTF8) if content.startswith(codecs.BOM_UTF8) else 0
    while start < len(content):
        end = content.find(b"\n", start + chunk_bytes) + 1 or len(content)
        yield start, content[start:end].removesuffix(b"\n") + b"\n"
        start = end
