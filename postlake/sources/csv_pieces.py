"""Align chunks of a large CSV file to record boundaries so they can be decoded in parallel.

A line break inside quotes does not end a record, which is why Spark reads such files in one task.
Here a file is split at arbitrary line breaks. Each chunk's final quote state is computed for both
starting states (inside and outside quotes), and a window over those flags resolves the actual one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlake.scaling import checkpoint, checkpoint_and_measure

# A quote opens a quoted cell only at the start of a cell; elsewhere it is a literal character.
_QUOTES_PATTERN = r'(?<![^,\n])"(?:[^"]++|"")*+"|(?<=[^,\n])"'
_ENDS_OUTSIDE_QUOTES_PATTERN = rf'^(?:[^"]++|{_QUOTES_PATTERN})*+\z'
_FIRST_RECORD_PATTERN = rf'^(?:\r?\n)*+(?:[^"\n]++|{_QUOTES_PATTERN})++\n'


def regroup_records(chunks_df: DataFrame) -> DataFrame:
    """Regroup ``(path, received_at, place, piece)`` rows into independently parseable CSV chunks.

    Input chunks hold a file's bytes without a byte order mark, end in a line feed and are ordered
    by ``place``. The result has the same columns, with the header and complete records per chunk.
    """
    # Latin-1 maps bytes to characters one to one, preserving invalid UTF-8 for later detection.
    text_df = chunks_df.withColumn("piece", F.decode("piece", "ISO-8859-1"))
    quote_prefixed = F.concat(F.lit('"'), "piece")
    remainder_length = (
        F.length(F.regexp_extract(quote_prefixed, _FIRST_RECORD_PATTERN, 0)) - 1
    )
    boundaries_df = _resolve_record_boundaries(
        text_df.select(
            "path",
            "place",
            (~F.col("piece").rlike(_ENDS_OUTSIDE_QUOTES_PATTERN)).alias("opens"),
            (~quote_prefixed.rlike(_ENDS_OUTSIDE_QUOTES_PATTERN)).alias("stays_open"),
            F.when(remainder_length > 0, remainder_length).alias("rest_of_record"),
        )
    )
    fragments_sql = """inline(array(
        struct(earlier_owner AS owner, left(piece, coalesce(cut, length(piece))) AS text),
        struct(place AS owner, substring(piece, cut + 1) AS text)))"""
    aligned_df = checkpoint(
        checkpoint_and_measure(boundaries_df)
        .join_to(text_df, ["path", "place"])
        .selectExpr("path", "received_at", "place", fragments_sql)
        .filter("text != ''")
        .groupBy("path", "received_at", "owner")
        .agg(
            F.expr(
                "array_join(sort_array(collect_list(struct(place, text))).text, '') AS text"
            )
        )
        .withColumnRenamed("owner", "place")
    )
    return _with_headers(aligned_df)


def _resolve_record_boundaries(quote_flags_df: DataFrame) -> DataFrame:
    """Find each chunk's first record boundary and the earlier chunk its leading text belongs to."""
    preceding = (
        Window.partitionBy("path")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # A chunk either resets the quote state to a known value, preserves it or toggles it.
    toggle_count = F.count_if(F.expr("opens AND NOT stays_open")).over(preceding)
    known_state = F.expr("IF(opens = stays_open, int(opens) + flips, NULL)")
    last_known_state = F.zeroifnull(
        F.last(known_state, ignorenulls=True).over(preceding)
    )
    last_owner = F.max(F.expr("IF(cut IS NULL, NULL, place)"))
    return (
        quote_flags_df.withColumn("flips", toggle_count)
        .withColumn("starts_in_quotes", (last_known_state + F.col("flips")) % 2 == 1)
        .withColumn("cut", F.expr("IF(starts_in_quotes, rest_of_record, 0)"))
        .withColumn("earlier_owner", last_owner.over(preceding))
        .withColumn("final_owner", last_owner.over(Window.partitionBy("path")))
        # Drop trailing chunks inside an unclosed quote. The file is still rejected without them.
        .filter("place <= final_owner")
        .select("path", "place", "cut", "earlier_owner")
    )


def _with_headers(chunks_df: DataFrame) -> DataFrame:
    headers_df = (
        chunks_df.select(
            "path",
            "place",
            F.regexp_extract("text", _FIRST_RECORD_PATTERN, 0).alias("record"),
        )
        .filter("record != ''")
        .groupBy("path")
        .agg(
            F.min("place").alias("header_place"),
            F.min_by("record", "place").alias("header"),
        )
    )
    chunk_sql = (
        "encode(IF(place > header_place, header || text, text), 'ISO-8859-1') AS piece"
    )
    return (
        checkpoint_and_measure(headers_df)
        .join_to(chunks_df, "path", "left", salt_by="place")
        .filter("header IS NULL OR place >= header_place")
        .selectExpr("path", "received_at", "place", chunk_sql)
    )
