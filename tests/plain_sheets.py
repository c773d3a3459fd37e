"""Simple reference readers for CSV files and workbooks that share no code with the library."""

import html
import io
import re
import zipfile

import pandas as pd
from pandas._libs.parsers import STR_NA_VALUES

_CSV_CELL = re.compile(r'(?:"((?:[^"]|"")*+)"|(?!")([^,\n]*?))(,|\r?\n)')


def read_sheet_reference(path, content):
    """Parse a file and return its error code (or None), header and ``(row_no, cells)`` records."""
    suffix = path.lower().rpartition(".")[2]
    if suffix not in ("csv", "xlsx", "xls"):
        return "unsupported", [], []
    try:
        (_, header), *records = (
            _read_csv_rows(content) if suffix == "csv" else _read_workbook_rows(content)
        )
    except (ValueError, zipfile.BadZipFile):
        return "unreadable", [], []
    if any(len(cells) > len(header) for _, cells in records):
        return "unreadable", [], []

    def normalize_row(cells):
        padded = cells + [""] * (len(header) - len(cells))
        return [None if cell in STR_NA_VALUES else cell for cell in padded]

    return None, header, [(row_no, normalize_row(cells)) for row_no, cells in records]


def _read_csv_rows(content):
    text = content.decode("utf-8-sig") + "\n"
    position = 0
    records = []
    cells = []
    while position < len(text):
        if not (cell_match := _CSV_CELL.match(text, position)):
            raise ValueError("a quote is not closed")
        (quoted, unquoted, delimiter), position = cell_match.groups(), cell_match.end()
        cells.append(unquoted if quoted is None else quoted.replace('""', '"'))
        if delimiter != ",":
            records += [cells] if len(cells) > 1 or unquoted != "" else []
            cells = []
    return enumerate(records)


def _read_workbook_rows(content):
    archive = zipfile.ZipFile(io.BytesIO(content))

    def read_part(name):
        return archive.read("xl/" + name.removeprefix("/xl/")).decode()

    sheet_rel_id = _find_elements(read_part("workbook.xml"), "sheet")[0][0]["r:id"]
    relationships = _find_elements(read_part("_rels/workbook.xml.rels"), "Relationship")
    targets = {
        key: attrs["Target"]
        for attrs, _ in relationships
        for key in (attrs["Id"], attrs["Type"].split("/")[-1])
    }
    strings_xml = (
        read_part(targets["sharedStrings"]) if "sharedStrings" in targets else ""
    )
    shared_strings = [
        _extract_text(item) for _, item in _find_elements(strings_xml, "si")
    ]
    for row_attrs, row_xml in _find_elements(read_part(targets[sheet_rel_id]), "row"):
        values = {
            ord(attrs["r"][0]) - 65: _parse_cell_value(attrs, body, shared_strings)
            for attrs, body in _find_elements(row_xml, "c")
        }
        if values:
            yield int(row_attrs["r"]) - 1, [
                values.get(column, "") for column in range(max(values) + 1)
            ]


def _parse_cell_value(attrs, body, shared_strings):
    cell_type = attrs.get("t", "n")
    value = _extract_text(body)
    if cell_type == "s":
        return shared_strings[int(value)]
    if cell_type == "b":
        return str(value == "1")
    if cell_type != "n" or not value:
        return value
    if attrs.get("s", "0") != "0":
        return str(
            (pd.Timestamp("1899-12-30") + pd.Timedelta(days=float(value))).round("s")
        )
    return repr(float(value)).removesuffix(".0")


def _find_elements(xml, tag):
    matches = re.findall(rf"<{tag}((?:\s[^>]*?)?)(?:/>|>(.*?)</{tag}>)", xml, re.DOTALL)
    return [
        (dict(re.findall(r'([\w:]+)="([^"]*)"', attrs_text)), body)
        for attrs_text, body in matches
    ]


def _extract_text(xml):
    text = html.unescape(re.sub("<[^>]*>", "", xml))
    return re.sub("_x([0-9A-F]{4})_", lambda match: chr(int(match[1], 16)), text)
