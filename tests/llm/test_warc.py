import base64
import gzip
import hashlib
import random
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postlake.llm.capture_index import build_index, loser_tree_merge, url_key
from postlake.llm.warc import read_archives, resolve_revisits, write_archives
from postlake.llm.warc_records import build_http_record, read_records
from tests.llm.corpora import generate_prose, with_conflicting_columns
from tests.support import assert_same_rows, collect_as_dict, frame, rows

PAGES_SCHEMA = "page_id long, url string, html string"


def sha1_base32(text):
    return base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()


def test_edge_case_pages_round_trip_through_standard_warc(spark, tmp_path):
    # A synthetic payload that mimics the boundary between two WARC records.
    fake_boundary = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0"
    long_text = generate_prose(0, 300_000)
    records = [
        (3, "http://a.test/", "<p>same</p>"),
        (2, "http://b.test/", "<p>same</p>"),
    ]
    records += [(None, "http://c.test/", "<p>same</p>"), (4, None, None), (5, "", "")]
    records += [(6, "http://d.test/a b\r\nX: y", fake_boundary)] * 2 + [
        (7, "http://e.test/", long_text)
    ]
    pages = with_conflicting_columns(
        frame(spark, records, PAGES_SCHEMA), "payload", "record", "date"
    )
    write_archives(pages, warc_dir := str(tmp_path / "warc"))

    captures = resolve_revisits(read_archives(spark, warc_dir))
    duplicate_metadata = (11, sha1_base32("<p>same</p>"))
    empty_metadata = (0, sha1_base32(""))
    assert_same_rows(
        rows(
            captures,
            "page_id",
            "record_type",
            "refers_to",
            "payload_bytes",
            "payload_digest",
        ),
        [
            (2, "response", None, *duplicate_metadata),
            (3, "revisit", 2, *duplicate_metadata),
            (None, "revisit", 2, *duplicate_metadata),
            (4, "response", None, *empty_metadata),
            (5, "revisit", 4, *empty_metadata),
            (6, "response", None, len(fake_boundary) + 1, sha1_base32(fake_boundary)),
            (6, "revisit", 6, len(fake_boundary) + 1, sha1_base32(fake_boundary)),
            (7, "response", None, len(long_text), sha1_base32(long_text)),
        ],
    )
    capture = captures.filter("page_id = 6 AND record_type = 'response'").first()
    assert (capture.url, capture.payload) == (
        "http://d.test/a%20b%0D%0AX:%20y",
        fake_boundary.encode(),
    )
    assert capture.archive.endswith(".warc.gz")
    archive = Path(capture.archive.removeprefix("file:")).read_bytes()
    record = gzip.decompress(archive[capture.offset : capture.offset + capture.length])
    assert record.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
    assert record.endswith(
        fake_boundary.encode() + b"\r\n\r\n"
    ) and record in gzip.decompress(archive)


def test_writes_one_capture_per_duplicate_row(spark, tmp_path):
    records = (
        [(1, "a", "same")] * 2050 + [(None, "b", "same")] * 2 + [(2, "c", "ab")] * 3
    )
    pages = frame(spark, records, PAGES_SCHEMA)
    write_archives(pages, warc_dir := str(tmp_path / "warc"), min_revisit_bytes=3)
    index = resolve_revisits(build_index(read_archives(spark, warc_dir)))
    actual = rows(
        index, "page_id", "record_type", "refers_to", "payload_bytes", "n_captures"
    )
    assert Counter(actual) == {
        (1, "response", None, 4, 2050): 1,
        (1, "revisit", 1, 4, 2050): 2049,
        (None, "revisit", 1, 4, 2): 2,
        (2, "response", None, 2, 3): 3,
    }
    assert len(set(rows(index, "record_id"))) == len(records)


@pytest.mark.parametrize(
    "damage", [lambda a: a[:-3], lambda a: a + b"junk", gzip.compress]
)
def test_rejects_corrupt_archive(damage):
    with pytest.raises(ValueError, match="gzip member at byte"):
        list(
            read_records(damage(build_http_record({"WARC-Type": "response"}, 2, b"hi")))
        )


@given(st.lists(st.lists(st.integers(0, 30)).map(sorted), max_size=13))
def test_loser_tree_merges_any_number_of_sorted_runs(runs):
    assert list(loser_tree_merge(runs)) == sorted(item for run in runs for item in run)


def test_url_key_canonicalizes_equivalent_urls(spark):
    expected_keys = {
        "https://me@WWW.Example.org:443/Page?b=2&a=1#top": "org,example)/page?a=1&b=2",
        "http://example.org./page?a=1&b=2": "org,example)/page?a=1&b=2",
        "http://m.example.org:8080": "org,example,m:8080)/",
        "No URL": "no url",
        None: "",
    }
    urls = frame(spark, [(url,) for url in expected_keys], "url string")
    assert collect_as_dict(urls, "url", url_key(F.col("url"))) == expected_keys


def test_index_orders_captures_across_archives_and_range_partitions(spark, tmp_path):
    rng = random.Random(0)
    sites = rng.choices(["hot", "a", "é", "z"], [5, 1, 1, 1], k=400)
    timestamps = [
        datetime(2024, 1, 1) + timedelta(hours=n) for n in rng.sample(range(9000), 400)
    ]
    records = [
        (n, f"http://{sites[n]}.test/", f"<p>{n % 50}", timestamps[n])
        for n in range(400)
    ]
    pages = frame(spark, records, f"{PAGES_SCHEMA}, fetched_at timestamp_ntz")
    write_archives(pages, warc_dir := str(tmp_path / "warc"), archive_bytes=8000)

    index = build_index(read_archives(spark, warc_dir), range_rows=30)
    expected, capture_counts = [], Counter()
    for position, n in enumerate(
        sorted(range(400), key=lambda n: (sites[n], timestamps[n]))
    ):
        capture_counts[sites[n]] += 1
        expected.append((position, n, capture_counts[sites[n]], sites.count(sites[n])))
    assert rows(index, "position", "page_id", "capture_no", "n_captures") == expected
    assert index.select("archive").distinct().count() > 10


def test_small_payloads_skip_dedup_and_empty_input_writes_no_records(spark, tmp_path):
    pages = frame(
        spark,
        [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")],
        PAGES_SCHEMA,
    )
    write_archives(pages, warc_dir := str(tmp_path / "some"), min_revisit_bytes=3)
    assert rows(
        read_archives(spark, warc_dir).filter("record_type = 'revisit'"), "page_id"
    ) == [(4,)]
    write_archives(pages.limit(0), warc_dir := str(tmp_path / "none"))
    assert rows(resolve_revisits(build_index(read_archives(spark, warc_dir)))) == []
