"""Jobs that run each operator with its production settings on a directory of Parquet tables.

The directory contains ``documents (doc_id, text)``, ``pages (page_id, url, html)``,
``labels (doc_id, quality, toxic)`` and ``embeddings (vec_id, embedding)``. The jobs return compact
audit tables; call the operators directly to get the texts, spans and files.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from postlake.llm.bpe import Codec, Tokenizer
from postlake.llm.capture_index import build_index
from postlake.llm.line_runs import remove_repeated_lines
from postlake.llm.near_duplicates import near_duplicate_classes
from postlake.llm.packing import pack_sequences
from postlake.llm.quality import assess_quality
from postlake.llm.spans import total_length
from postlake.llm.substrings import remove_repeated_strings
from postlake.llm.token_counts import length_histogram
from postlake.llm.top_k import exact_top_k, is_finite
from postlake.llm.url_filter import (
    ALLOW,
    BLOCK,
    classify_urls,
    create_listed_rules,
    mine_rules,
    extract_path,
)
from postlake.llm.warc import read_archives, resolve_revisits, write_archives
from postlake.llm.workspace import persist_result
from postlake.scaling import ensure_min_partitions
from postlake.sources.folders import ScratchFolder
from postlake.sources.tables import require_location

URL_RULES = (
    (ALLOW, "org/"),
    (BLOCK, "example.org/es/"),
    (BLOCK, "example.org/en/1"),
    (ALLOW, "com/fr/"),
    (BLOCK, "com/de/"),
)
QUERY_EVERY = 50
QUANTISATION_SCALE = 256

_ROUND_TRIP_TYPE = pa.struct(
    [
        ("n_tokens", pa.int64()),
        ("ids_sha256", pa.string()),
        ("decoded_sha256", pa.string()),
    ]
)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(
        require_location(spark, f"{data_dir}/{table_name}.parquet")
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base statistics, probability of being good and filter decision."""
    scores = assess_quality(read_corpus_table(spark, data_dir, "documents")).scores
    stat_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return scores.select("doc_id", *stat_cols, "base_failed", "kept", "p_good")


def warc_round_trip(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all pages as WARC to a new folder, read them back and return the capture index."""
    folder = folder or f"{ScratchFolder(spark, 'archives').path}/warc"
    write_archives(read_corpus_table(spark, data_dir, "pages"), folder)
    index = resolve_revisits(build_index(read_archives(spark, folder, payloads=False)))
    record_cols = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    return index.select(*record_cols, "url_key", "position", "capture_no", "n_captures")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings; return removal counts and a digest per document."""
    removed_bytes = total_length(F.col("removed_spans"))
    return remove_repeated_strings(_read_texts(spark, data_dir)).select(
        "doc_id",
        (F.length("kept_bytes") + removed_bytes).alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, ranks_file: str | None = None
) -> DataFrame:
    """Return the token count histogram, with totals, quantiles and truncated totals."""
    return length_histogram(_read_texts(spark, data_dir), Tokenizer.load(ranks_file))


def bucket_packing(
    spark: SparkSession, data_dir: str, ranks_file: str | None = None
) -> DataFrame:
    """Return the token ids, bucket, batch and slot of every training sequence."""
    return pack_sequences(_read_texts(spark, data_dir), Tokenizer.load(ranks_file))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to rules mined from the labels.

    Pages are joined to labels using the last number in the URL path as the document id. A page is
    a block example if its document is labelled toxic or low quality.
    """
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    doc_id = F.regexp_extract(
        extract_path(F.col("url")), r"(?<!\d)(\d++)\D*+$", 1
    ).try_cast("long")
    labels = read_corpus_table(spark, data_dir, "labels").dropna(
        "all", subset=["quality", "toxic"]
    )
    verdict = (
        F.when(F.expr("quality = 0 OR toxic = 1"), BLOCK)
        .otherwise(ALLOW)
        .alias("verdict")
    )
    examples = pages.withColumn("doc_id", doc_id).join(
        labels.select("doc_id", verdict), "doc_id"
    )
    return classify_urls(
        pages, create_listed_rules(spark, URL_RULES), mine_rules(examples)
    ).drop("url")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, ranks_file: str | None = None
) -> DataFrame:
    """Encode and decode every text; return the token count and digests of both results."""
    tokenizer = Tokenizer.load(ranks_file)
    codec = Codec(tokenizer.ranks)

    def summarise_tokens(ids: np.ndarray) -> tuple[int, str, str]:
        buffers = (ids.astype("<u4"), codec.decode(ids.tolist()))
        return len(ids), *(hashlib.sha256(buffer).hexdigest() for buffer in buffers)

    def summarise_batch(id_lists: pa.Array) -> pa.Array:
        return pa.array(
            [summarise_tokens(ids.values.to_numpy()) for ids in id_lists],
            _ROUND_TRIP_TYPE,
        )

    # Chained UDFs share one Python worker, so neither ids nor decoded bytes return to the JVM.
    summary = F.arrow_udf(summarise_batch, from_arrow_type(_ROUND_TRIP_TYPE))(
        tokenizer.encode("text")
    )
    digests = _read_texts(spark, data_dir).select("doc_id", summary.alias("found"))
    # Materialise as a separate step so the texts reach the Python worker in small batches.
    return persist_result(digests.select("doc_id", "found.*"), "token-digests")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate line runs, keeping first occurrences; return the texts and removal counts."""
    return remove_repeated_lines(_read_texts(spark, data_dir)).select(
        "doc_id",
        "text",
        total_length(F.col("removed_runs")).alias("n_removed_lines"),
        F.size("removed_runs").cast("long").alias("n_removed_runs"),
    )


def top_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all quantised embeddings for the top five matches of every fiftieth vector."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings").where(
        is_finite(F.col("embedding"))
    )
    quantised = F.transform(
        "embedding", lambda x: F.floor(QUANTISATION_SCALE * x.cast("double"))
    )
    vectors = embeddings.select("vec_id", quantised.alias("embedding"))
    return exact_top_k(vectors.where(F.col("vec_id") % QUERY_EVERY == 0), vectors)


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, marking the smallest id in each as kept."""
    clusters = near_duplicate_classes(_read_texts(spark, data_dir))
    return clusters.select(
        "doc_id", "class_id", "class_size", F.col("is_first").alias("kept")
    )
