"""Read and write pipe-delimited text for lossless round trips with external systems."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# Quoted line breaks make a file unsplittable, so files are kept small enough for one task each.
RECORDS_PER_FILE = 500_000

_DIALECT = {
    "sep": "|",
    "quote": '"',
    "escape": '"',
    # Defaults to the NUL character, which would then be stripped from the data.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "encoding": "UTF-8",
    "header": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def cast_to_strings(df: DataFrame) -> DataFrame:
    """Cast all columns to strings: plain integers, and fractional seconds only when nonzero."""
    return df.selectExpr(*(f"CAST({name} AS STRING) AS {name}" for name in df.columns))


def write_delimited(df: DataFrame, folder: str, compression: str = "none") -> None:
    """Write files with headers to a new folder. Nulls are empty fields; empty strings are quoted."""
    writer = cast_to_strings(df).write.options(
        **_DIALECT, maxRecordsPerFile=RECORDS_PER_FILE
    )
    writer.csv(folder, compression=compression)


def read_delimited(
    spark: SparkSession, folder: str, columns: Sequence[str]
) -> DataFrame:
    """Read pipe-delimited files as string columns, matched by position."""
    # Spark reads a quoted empty field as null unless nullValue is a sentinel that never occurs.
    reader = spark.read.options(**_DIALECT, multiLine=True, nullValue=uuid.uuid4().hex)
    return reader.schema(", ".join(f"{name} string" for name in columns)).csv(folder)
