"""Executor-side parsing of a sheet's bytes into a header and blocks of string rows."""

from __future__ import annotations

import csv
import io
import lzma
import re
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from itertools import batched
from xml.etree.ElementTree import ParseError

import pyarrow as pa

from postlake.sources.workbook import workbook_records

CSV_SUFFIXES = (".csv",)
WORKBOOK_SUFFIXES = (".xlsx", ".xls")
BLOCK_ROWS = 1000
MAX_BUFFERED_BYTES = 64 * 1024 * 1024

ROWS_TYPE = pa.list_(
    pa.struct([("row_no", pa.int64()), ("cells", pa.list_(pa.string()))])
)

_CORRUPT_FILE_ERRORS = (
    ValueError,
    LookupError,
    ArithmeticError,
    EOFError,
    OSError,
    RuntimeError,
    ParseError,
    csv.Error,
    lzma.LZMAError,
    zipfile.BadZipFile,
    zlib.error,
)

# The csv module treats any CR as a record terminator, so a lone CR is temporarily replaced with a
# surrogate code point that cannot occur in valid UTF-8.
_LONE_CR = re.compile(r"\r(?=[^\n])")
_CR_PLACEHOLDER = "\ud800"

Record = tuple[int, list]


def read_sheet(
    path: str,
    content: bytes | None,
    null_markers: frozenset,
    held_bytes: int = MAX_BUFFERED_BYTES,
) -> tuple[dict, Iterable[pa.Array]]:
    """Return a sheet's ``header``, ``n_rows`` and blocks, or ``problem`` and ``reason`` on failure.

    All records are parsed before any is returned, so corruption anywhere rejects the whole sheet.
    A sheet that decodes to more than ``held_bytes`` is re-parsed lazily instead of being buffered.
    """
    if path.lower().endswith(CSV_SUFFIXES):
        parse_records = csv_records
    elif path.lower().endswith(WORKBOOK_SUFFIXES):
        parse_records = workbook_records
    else:
        return {
            "problem": "unsupported",
            "reason": "not a .csv, .xlsx or .xls file",
        }, []
    if content is None:
        return {
            "problem": "unreadable",
            "reason": "too large, or it could not be opened",
        }, []
    buffer, n_rows, n_bytes = [], 0, 0
    try:
        header, blocks = _split_header_and_blocks(parse_records(content), null_markers)
        for block in blocks:
            n_rows, n_bytes = n_rows + len(block.values), n_bytes + block.nbytes
            if n_bytes <= held_bytes:
                buffer.append(block)
    except _CORRUPT_FILE_ERRORS as error:
        return {
            "problem": "unreadable",
            "reason": f"{type(error).__name__}: {error}",
        }, []
    blocks = (
        buffer
        if n_bytes <= held_bytes
        else _split_header_and_blocks(parse_records(content), null_markers)[1]
    )
    return {"header": header, "n_rows": n_rows}, blocks


def csv_records(content: bytes) -> Iterator[Record]:
    """Yield ``(row_no, cells)`` for each record of a UTF-8 CSV file, with the header as row 0.

    Records end at LF or CRLF. Any other CR is preserved as data, unless it is the final byte.
    """
    reached_eof, has_lone_cr, n_columns = False, False, None

    def iter_lines() -> Iterator[str]:
        nonlocal reached_eof, has_lone_cr
        for line in io.TextIOWrapper(io.BytesIO(content), "utf-8-sig", newline="\n"):
            if "\r" in line and _LONE_CR.search(line):
                line, has_lone_cr = _LONE_CR.sub(_CR_PLACEHOLDER, line), True
            yield line
        reached_eof = True

    csv.field_size_limit(max(len(content), csv.field_size_limit()))
    for row_no, cells in enumerate(filter(None, csv.reader(iter_lines()))):
        # The reader only reaches EOF mid-record when a quoted field is left unclosed.
        if reached_eof:
            raise ValueError("the last record has an unclosed quote")
        if has_lone_cr:
            cells, has_lone_cr = [
                cell.replace(_CR_PLACEHOLDER, "\r") for cell in cells
            ], False
        n_columns = n_columns or len(cells)
        if len(cells) > n_columns:
            raise ValueError(
                f"the record that starts {cells[0][:40]!r} is longer than the header"
            )
        yield row_no, cells


def _split_header_and_blocks(
    records: Iterator[Record], null_markers: frozenset
) -> tuple[list, Iterator[pa.Array]]:
    row_no, header = next(records, (None, None))
    if row_no != 0:
        raise ValueError("no header")
    n_columns = len(header)

    def normalize_row(cells: list) -> list:
        values = [None if cell in null_markers else cell for cell in cells[:n_columns]]
        return values + [None] * (n_columns - len(values))

    rows = ((row_no, normalize_row(cells)) for row_no, cells in records)
    blocks = (pa.array([block], ROWS_TYPE) for block in batched(rows, BLOCK_ROWS))
    return [name or "" for name in header], blocks
