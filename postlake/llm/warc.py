"""Write pages to WARC files with payload deduplication, and read WARC files as captures."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from datetime import datetime
from itertools import batched
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postlake.llm.documents import NULL_ID_SENTINEL, digest
from postlake.llm.warc_records import (
    Record,
    encode_base32,
    compress_gzip_member,
    build_http_record,
    payload_digest,
    read_records,
)
from postlake.llm.workspace import Workspace
from postlake.scaling import salted_join, get_shuffle_partitions
from postlake.sources.folders import Folder
from postlake.sources.tables import require_location

RESPONSE, REVISIT = "response", "revisit"
CAPTURES_SCHEMA = (
    "archive string, offset long, length long, record_id string, record_type string, "
    "page_id long, url string, captured_at timestamp, payload_digest string, "
    "payload_bytes long, refers_to_record string"
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNKNOWN_URL = "about:blank"
_UNKNOWN_DATE = "1970-01-01T00:00:00Z"
_ESCAPED_IN_URLS = {code: f"%{code:02X}" for code in [*range(0x21), 0x7F]}
_ROWS_PER_BATCH = 512
_COPIES_PER_SLICE = 1024


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 16 << 20,
) -> None:
    """Write one WARC record per ``(page_id, url, html)`` row to a new directory of archives.

    The payload is the UTF-8 encoded HTML. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the lowest id becomes a response record and the rest become revisit
    records. The ``.warc.gz`` files, about ``archive_bytes`` each, go through Spark's built-in
    writer, so any file system works and failed tasks leave no partial output.

    Record dates come from the ``fetched_at`` timestamp column, or default to the Unix epoch. Null
    HTML becomes an empty payload, a null URL becomes ``about:blank``, and control characters and
    spaces in URLs are percent-encoded. Null ids sort last, and each duplicate row gets a record
    with a unique id. Other columns are ignored. Empty input produces a directory with no records.
    """
    records = _build_records(pages)
    with Workspace(pages.sparkSession, "warc") as workspace:
        is_small = F.col("payload_bytes") < min_revisit_bytes
        # Duplicate rows only need the payload if it is below the revisit threshold.
        pruned = records.withColumn("payload", F.when(is_small, F.col("payload")))
        record_counts = workspace.save(pruned.groupBy(*pruned.columns).count())
        dedup_candidates = record_counts.where(~is_small)
        sort_key = F.struct(
            F.coalesce("page_id", F.lit(NULL_ID_SENTINEL)), "date", "url", "record"
        )
        originals = dedup_candidates.groupBy("sha1").agg(
            F.min(sort_key).alias("original"), F.expr("sum(count) n")
        )
        shared_payloads = originals.where("n > 1").drop("n")
        duplicates = workspace.save(
            salted_join(
                dedup_candidates, shared_payloads, ["sha1"], "inner", salt_by="record"
            )
        )
        revisits = duplicates.where("record <> original.record").select(
            "record", "original"
        )
        unique_records = records.dropDuplicates(["record"]).join(
            revisits, "record", "left"
        )
        records_to_expand = duplicates.unionByName(
            record_counts.where(is_small), allowMissingColumns=True
        )
        output_records = unique_records.unionByName(
            _expand_duplicates(records_to_expand)
        )

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for archive in _build_archives(batches, archive_bytes):
                yield pa.record_batch({"archive": pa.array([archive], pa.binary())})

        archives = output_records.mapInArrow(
            encode_batches, "archive binary"
        ).selectExpr("string(archive)")
        with workspace.step():
            archives.write.option("maxRecordsPerFile", 1).text(
                output_dir, "none", lineSep="\0"
            )
    Folder(pages.sparkSession, output_dir).change_suffixes(".txt", ".warc.gz")


def _build_records(pages: DataFrame) -> DataFrame:
    payload = F.coalesce("html", F.lit("")).cast("binary")
    records = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.coalesce("url", F.lit(_UNKNOWN_URL)).alias("url"),
        _warc_date(pages).alias("date"),
        F.unhex(F.sha1(payload)).alias("sha1"),
        F.length(payload).alias("payload_bytes"),
        payload.alias("payload"),
    )
    return records.withColumn(
        "record", digest(F.to_json(F.struct("page_id", "url", "date", "sha1")))
    )


def _expand_duplicates(record_counts: DataFrame) -> DataFrame:
    """Generate ``count - 1`` copies of each record across tasks, with ids derived from copy number."""
    slice_starts_expr = (
        f"explode(sequence(1L, count - 1, {_COPIES_PER_SLICE}L)) AS start"
    )
    copy_numbers_expr = f"explode(sequence(start, least(start + {_COPIES_PER_SLICE}, count) - 1)) AS copy"
    return (
        record_counts.where("count > 1")
        .selectExpr("*", slice_starts_expr)
        .repartition(get_shuffle_partitions(record_counts), "record", "start")
        .selectExpr("*", copy_numbers_expr)
        .withColumn("record", digest(F.to_json(F.struct("record", "copy"))))
        .drop("count", "start", "copy")
    )


def _warc_date(pages: DataFrame) -> Column:
    """Format ``fetched_at`` as a UTC WARC date, treating timestamps without a time zone as UTC."""
    utc_expr = {
        "timestamp_ntz": "fetched_at",
        "timestamp": "timestampadd(SECOND, unix_seconds(fetched_at), TIMESTAMP_NTZ '1970-01-01')",
    }.get(dict(pages.dtypes).get("fetched_at"), "NULL")
    formatted = F.expr(f"replace(left(string({utc_expr}), 19), ' ', 'T') || 'Z'")
    return F.coalesce(formatted, F.lit(_UNKNOWN_DATE))


def _build_archives(
    batches: Iterator[pa.RecordBatch], archive_bytes: int
) -> Iterator[bytes]:
    # The text writer always appends a line separator. An empty gzip member ends in a zero byte, so
    # each archive ends with an empty member minus that byte, which the separator then supplies.
    trailer = compress_gzip_member(b"")[:-1]
    archive = bytearray()
    for batch in batches:
        for offset in range(0, len(batch), _ROWS_PER_BATCH):
            for row in batch.slice(offset, _ROWS_PER_BATCH).to_pylist():
                archive += _encode_warc_row(row)
                if len(archive) >= archive_bytes:
                    yield bytes(archive + trailer)
                    archive.clear()
    if archive:
        yield bytes(archive + trailer)


def _encode_warc_row(row: dict[str, Any]) -> bytes:
    original = row["original"]
    fields = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": _record_id(row["record"]),
        "WARC-Date": row["date"],
        "WARC-Target-URI": row["url"].translate(_ESCAPED_IN_URLS),
        "WARC-Payload-Digest": f"sha1:{encode_base32(row['sha1'])}",
        "Page-ID": row["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original["record"]),
            "WARC-Refers-To-Target-URI": original["url"].translate(_ESCAPED_IN_URLS),
            "WARC-Refers-To-Date": original["date"],
        }
    return build_http_record(
        fields, row["payload_bytes"], b"" if original else row["payload"]
    )


def _record_id(record_digest: bytes) -> str:
    return f"<{uuid.UUID(bytes=record_digest, version=3).urn}>"


def read_archives(
    spark: SparkSession, input_dir: str, payloads: bool = True
) -> DataFrame:
    """Read a directory of WARC.gz files into one ``CAPTURES_SCHEMA`` row per response or revisit.

    A response's digest and size are computed from the bytes read, which are returned as ``payload``
    unless ``payloads`` is false. A revisit takes its digest from the header and has no size or
    payload; see ``resolve_revisits``. Tasks load whole files into memory, so each must be under
    2 GB. A corrupt file fails the job with an error that includes its path.
    """
    schema = StructType.fromDDL(
        CAPTURES_SCHEMA + (", payload binary" if payloads else "")
    )
    arrow_schema = to_arrow_schema(schema)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                for rows in batched(
                    _iter_captures(path, content.as_buffer()), _ROWS_PER_BATCH
                ):
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    files = spark.read.format("binaryFile").load(require_location(spark, input_dir))
    return files.select("path", "content").mapInArrow(decode_batches, schema)


def _iter_captures(path: str, archive: bytes) -> Iterator[dict[str, Any]]:
    try:
        for record in read_records(archive):
            if record.fields.get("warc-type") in (RESPONSE, REVISIT):
                yield {"archive": path, **_parse_capture(record)}
    except ValueError as error:
        raise ValueError(f"cannot read {path}: {error}") from error


def _parse_capture(record: Record) -> dict[str, Any]:
    get_field = record.fields.get
    capture = {
        "offset": record.offset,
        "length": record.length,
        "record_id": get_field("warc-record-id"),
        "record_type": get_field("warc-type"),
        "page_id": int(get_field("page-id")) if get_field("page-id") else None,
        "url": get_field("warc-target-uri"),
        "captured_at": datetime.fromisoformat(get_field("warc-date", _UNKNOWN_DATE)),
        "refers_to_record": get_field("warc-refers-to"),
    }
    if capture["record_type"] == REVISIT:
        return capture | {
            "payload_digest": get_field("warc-payload-digest", "").removeprefix("sha1:")
        }
    payload = record.payload
    payload_metadata = {
        "payload_digest": payload_digest(payload),
        "payload_bytes": len(payload),
    }
    return capture | payload_metadata | {"payload": payload}


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Fill in each revisit's ``payload_bytes`` and ``refers_to`` page id from its response.

    Both stay null if the response is missing from ``captures``. The input is scanned several times,
    so it should be a persisted table.
    """
    responses = captures.where(F.col("record_type") == RESPONSE)
    originals = responses.groupBy(F.col("record_id").alias("refers_to_record")).agg(
        F.min("page_id").alias("refers_to"),
        F.min("payload_bytes").alias("payload_bytes"),
    )
    revisits = captures.where(F.col("record_type") == REVISIT).drop(
        "payload_bytes", "refers_to"
    )
    resolved = salted_join(
        revisits, originals, ["refers_to_record"], "left", salt_by="record_id"
    )
    return responses.withColumn("refers_to", F.lit(None).cast("long")).unionByName(
        resolved
    )
