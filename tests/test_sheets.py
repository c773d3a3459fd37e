"""Decoding CSV files and workbooks. The damaged files here are made up for the tests."""

import csv
import io
import random
from datetime import datetime

import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postlake.functions.cells import MISSING_MARKERS
from postlake.session import setting
from postlake.sources.records import BLOCK_ROWS, csv_records, read_sheet
from postlake.sources.sheets import (
    decode_sheets,
    get_sheet_metadata,
    explode_sheet_rows,
)
from postlake.sources.uploads import read_uploads
from postlake.sources.workbook import workbook_records
from tests.support import rows, make_uploads
from tests.workbooks import workbook, workbook_from_xml

EDGE_CASE_TEXT = st.text(st.sampled_from('a0 ,"\\\r\n\t\x00é🙂'), max_size=6)


def to_csv_bytes(records, **dialect):
    buffer = io.StringIO(newline="")
    csv.writer(buffer, **dialect).writerows(records)
    return buffer.getvalue().encode()


def make_edge_case_csv_files():
    rng = random.Random(3)
    cells = [
        "",
        "NA",
        "a",
        'say "x"',
        "l1\nl2\n\nl3",
        '"\n"\n',
        "a,\r\n",
        "é🙂",
        "x\n" * 40,
    ]
    records = [["id", "te\nxt", "n"], *(rng.choices(cells, k=3) for _ in range(120))]
    files = {
        "plain.csv": to_csv_bytes(records),
        "a b+[1]%.CSV": b"\xef\xbb\xbf"
        + to_csv_bytes(records, quoting=csv.QUOTE_ALL, lineterminator="\n"),
        "_hidden.csv": b"\xef\xbb\xbf" + to_csv_bytes(records).rstrip(),
        "blank_start.csv": b"\n" * 200 + to_csv_bytes(records).rstrip(),
        "only_blank.csv": b"\r\n" * 200,
        "stray_quotes.csv": b"a,b\n" + b'5" nail,"x\ny"z"\n\n' * 40,
        "late_bad_byte.csv": to_csv_bytes(records) + b"\xe9\n",
        "late_long_record.csv": to_csv_bytes(records) + b"1,2,3,4\n",
        "unclosed.csv": to_csv_bytes(records) + b'1,"' + b"x\n" * 100,
        "book.xlsx": workbook([["id"], ["1"]]),
    }
    for n in range(30):
        noise = "".join(
            rng.choices(['"', '""', ",", "\n", "\n", "\r\n", "\r", "ab"], k=150)
        )
        files[f"noise_{n}.csv"] = ("h," * 30 + "\n" + noise).encode()
    return files


def collect_sheet_contents(sheets):
    metadata = rows(get_sheet_metadata(sheets), "path", "problem", "header", "n_rows")
    return metadata, rows(explode_sheet_rows(sheets), "path", "row_no", "cells")


@given(
    st.lists(st.lists(EDGE_CASE_TEXT, min_size=3, max_size=3), min_size=1),
    st.booleans(),
)
def test_csv_round_trip(records, with_bom):
    content = b"\xef\xbb\xbf" * with_bom + to_csv_bytes(records)
    assert list(csv_records(content)) == list(enumerate(records))


@given(
    st.lists(
        st.lists(st.text('a <&"\r\n\té', min_size=1), min_size=1, max_size=4),
        min_size=1,
    )
)
def test_workbook_round_trip(records):
    assert list(workbook_records(workbook(records))) == list(enumerate(records))


@given(st.data())
def test_corrupt_workbook_is_rejected_or_parsed_without_raising(data):
    content = bytearray(workbook([["id", "n"], ["a", 1.5]]))
    content[data.draw(st.integers(0, len(content) - 1))] = data.draw(
        st.integers(0, 255)
    )
    metadata, _ = read_sheet("book.xlsx", bytes(content), frozenset())
    assert metadata.get("problem") == "unreadable" or metadata["header"] == ["id", "n"]


@pytest.mark.parametrize(
    ("path", "content", "problem"),
    [
        ("a.json", b"id\n1\n", "unsupported"),
        ("a.csv", b"", "unreadable"),
        ("a.csv", b"\xef\xbb\xbf\r\n", "unreadable"),
        ("a.csv", b'id\n"1\n', "unreadable"),
        ("a.csv", b'id\n"', "unreadable"),
        ("a.csv", b"id\n1,\n", "unreadable"),
        ("a.csv", b"id\n\xff\n", "unreadable"),
        ("a.xls", b"\xd0\xcf\x11\xe0", "unreadable"),
        ("a.xlsx", b"id\n1\n", "unreadable"),
        pytest.param("a.xlsx", workbook([]), "unreadable", id="empty workbook"),
    ],
)
def test_invalid_files_return_rejection_reason_and_no_rows(path, content, problem):
    metadata, blocks = read_sheet(path, content, frozenset())
    assert (metadata["problem"], blocks) == (problem, [])
    assert metadata["reason"]


@pytest.mark.parametrize("table", ["post_files", "label_files"])
def test_sample_csv_parsing_matches_pandas(data_dir, table):
    n_compared = 0
    for file in pd.read_parquet(f"{data_dir}/{table}.parquet").itertuples():
        metadata, blocks = read_sheet(
            file.path, file.content, frozenset(MISSING_MARKERS)
        )
        if file.path.lower().endswith(".csv") and "header" in metadata:
            expected = pd.read_csv(io.BytesIO(file.content), dtype=str)
            cells = [row["cells"] for block in blocks for row in block[0].as_py()]
            assert metadata["header"] == list(expected.columns)
            assert cells == expected.where(expected.notna(), None).to_numpy().tolist()
            n_compared += 1
    assert n_compared >= 10


def test_workbook_values_are_converted_to_strings():
    nearly_midnight = datetime(2024, 1, 1, 23, 59, 59, 600_000)
    values = [3.0, -0.0, 0.1, 1e-7, 1.2e3, 1e21, True, None, nearly_midnight]
    expected = ["3", "0", "0.1", "0.0000001", "1200", "1" + "0" * 21, "True", None]
    assert list(workbook_records(workbook([["h"], [], values]))) == [
        (0, ["h"]),
        (2, [*expected, "2024-01-02 00:00:00"]),
    ]


def test_serial_dates_are_converted_up_to_max_datetime():
    cells = "".join(
        f'<c s="1"><v>{serial}</v></c>' for serial in (2958465, 2958465.999999, 2958466)
    )
    expected = ["9999-12-31 00:00:00", "9999-12-31 23:59:59", "2958466"]
    assert list(workbook_records(workbook_from_xml(f"<row>{cells}</row>"))) == [
        (0, expected)
    ]


def test_workbook_supports_shared_strings_custom_formats_and_1904_date_system():
    shared_strings = (
        "<si><r><t>a_x000D_</t></r><r><t> b</t></r><rPh><t>reading</t></rPh></si>"
    )
    cells = '<c t="s"><v>0</v></c><c s="2"><v>1.5</v></c><c s="3"><v>1.5</v></c>'
    cells += '<c t="str"><f>A1</f><v>text</v></c><c r="AB1"><v>7</v></c>'
    content = workbook_from_xml(
        f'<row>{cells}</row><row><c s="1"/></row>',
        shared_strings,
        '<workbookPr date1904="1"/>',
    )
    expected = ["a\r b", "1904-01-02 12:00:00", "1.5", "text", *[None] * 23, "7"]
    assert list(workbook_records(content)) == [(0, expected)]


def test_decode_pads_rows_nulls_missing_markers_and_numbers_across_blocks(spark):
    text = 'id,t\n007," NA"\n\n"NA"\n' + "x,y\n" * BLOCK_ROWS
    metadata, records = collect_sheet_contents(
        decode_sheets(make_uploads(spark, {"a.csv": text}))
    )
    assert metadata == [("a.csv", None, ["id", "t"], BLOCK_ROWS + 2)]
    assert [row_no for _, row_no, _ in records] == list(range(1, BLOCK_ROWS + 3))
    assert [cells for _, _, cells in records[:2]] == [["007", " NA"], [None, None]]


def test_split_decoding_matches_whole_file_decoding(spark):
    uploads_df = make_uploads(spark, make_edge_case_csv_files())
    assert collect_sheet_contents(
        decode_sheets(uploads_df, piece_bytes=20)
    ) == collect_sheet_contents(decode_sheets(uploads_df))


def test_read_uploads_splits_large_files(spark, tmp_path):
    (tmp_path / "inner").mkdir()
    for name, content in make_edge_case_csv_files().items():
        (tmp_path / "inner" / name).write_bytes(content)
    expected = collect_sheet_contents(decode_sheets(read_uploads(spark, tmp_path)))
    small_split_settings = {
        "spark.sql.files.maxPartitionBytes": "2000",
        "spark.sql.files.openCostInBytes": "0",
    }
    with setting(
        spark,
        {**small_split_settings, "spark.sql.execution.arrow.maxRecordsPerBatch": "25"},
    ):
        splits_df = read_uploads(spark, tmp_path, split_above=100)
        assert splits_df.where(F.col("path").endswith("plain.csv")).count() > 10
        assert collect_sheet_contents(decode_sheets(splits_df)) == expected


def test_read_uploads_raises_on_missing_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="absent"):
        read_uploads(spark, tmp_path / "absent")


def test_highly_compressed_workbook_decodes_with_bounded_memory():
    header, row = (f'<row><c t="s"><v>{n}</v></c></row>' for n in (0, 1))
    shared_strings = f"<si><t>text</t></si><si><t>{'x' * 2000}</t></si>"
    content = workbook_from_xml(header + row * 20 * BLOCK_ROWS, shared_strings)
    baseline_bytes = pa.total_allocated_bytes()
    metadata, blocks = read_sheet("book.xlsx", content, frozenset(), held_bytes=1 << 20)
    assert metadata == {"header": ["text"], "n_rows": 20 * BLOCK_ROWS}
    row_numbers = []
    for block in blocks:
        assert pa.total_allocated_bytes() - baseline_bytes < 10 << 20
        assert block.values[-1]["cells"].as_py() == ["x" * 2000]
        row_numbers += block.values.field("row_no").to_pylist()
    assert row_numbers == list(range(1, 20 * BLOCK_ROWS + 1))

    corrupt_content = workbook_from_xml(
        header + row * 2 * BLOCK_ROWS + row.replace("1", "7"), shared_strings
    )
    metadata, blocks = read_sheet(
        "book.xlsx", corrupt_content, frozenset(), held_bytes=1 << 20
    )
    assert (metadata["problem"], blocks) == ("unreadable", [])
