"""Readers for the jobs' Parquet input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from postlake.schemas import INPUT_SCHEMAS
from postlake.sources.folders import Folder, escape_glob


def require_location(spark: SparkSession, path: str) -> str:
    """Return ``path`` glob-escaped for Spark readers, failing fast if it does not exist."""
    if not Folder(spark, path).exists():
        raise FileNotFoundError(f"input location does not exist: {path}")
    return escape_glob(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``<data_dir>/<name>.parquet``, a file or a folder of files."""
    reader = (
        spark.read.schema(INPUT_SCHEMAS[name]) if INPUT_SCHEMAS[name] else spark.read
    )
    return reader.parquet(require_location(spark, f"{data_dir}/{name}.parquet"))


def create_empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    nulls = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in fields
    ]
    return spark.range(1).selectExpr(*nulls).limit(0)
