"""Read the first sheet of an Excel workbook as text. Spark has no reader for this format."""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timedelta
from decimal import Decimal
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

# IDs of the built-in ECMA-376 date and time number formats.
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_ESCAPED_CHARACTER = re.compile(r"_x(00[01][0-9A-Fa-f]|005[Ff])_")


def workbook_records(content: bytes) -> Iterator[tuple[int, list[str | None]]]:
    """Yield ``(zero-based row index, cells)`` for each non-empty row of the first sheet."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    book_path = _read_relationships(archive, "")["officeDocument"]
    book = _parse_xml_part(archive, book_path)
    rels = _read_relationships(archive, book_path)
    first_sheet = book.findall("{*}sheets/{*}sheet")[0]
    rel_id = {name.rpartition("}")[2]: value for name, value in first_sheet.items()}[
        "id"
    ]
    formats = _CellFormats(
        shared=[
            _extract_rich_text(item)
            for item in _iter_elements(archive, rels.get("sharedStrings"), "si")
        ],
        date_styles=_find_date_styles(_parse_xml_part(archive, rels.get("styles"))),
        from_1904=any(
            p.get("date1904") in ("1", "true") for p in book.findall("{*}workbookPr")
        ),
    )
    row_number = 0
    for row in _iter_elements(archive, rels[rel_id], "row"):
        row_number = int(row.get("r", row_number + 1))
        values, column = {}, -1
        for cell in row.iterfind("{*}c"):
            column = _column_index(cell.get("r")) if cell.get("r") else column + 1
            if (text := formats.text_of(cell)) is not None:
                values[column] = text
        if values:
            yield row_number - 1, [
                values.get(column) for column in range(max(values) + 1)
            ]


@dataclass
class _CellFormats:
    shared: list[str]
    date_styles: set[int]
    from_1904: bool

    def text_of(self, cell: Element) -> str | None:
        cell_type = cell.get("t", "n")
        value = cell.findtext("{*}v")
        if cell_type == "inlineStr":
            return "".join(_extract_rich_text(item) for item in cell.iterfind("{*}is"))
        if not value:
            return None
        if cell_type == "s":
            return self.shared[int(value)]
        if cell_type == "b":
            return str(value in ("1", "true"))
        if cell_type == "d":
            return _format_to_nearest_second(
                datetime.fromisoformat(value.removesuffix("Z"))
            )
        if cell_type != "n":
            return value
        number = float(value)
        if int(cell.get("s", 0)) in self.date_styles:
            epoch = self._day_zero(number)
            # Both Excel and Python support dates only through the year 9999.
            if 0 <= number < (datetime.max - epoch).days + 1:
                return _format_to_nearest_second(epoch + timedelta(days=number))
        if value.isdecimal():
            return str(int(value))
        return format(Decimal(repr(number + 0.0)).normalize(), "f")

    def _day_zero(self, serial: float) -> datetime:
        if self.from_1904:
            return datetime(1904, 1, 1)
        # The 1900 date system includes the nonexistent leap day 29 February 1900 (serial 60).
        return datetime(1899, 12, 31) if serial < 60 else datetime(1899, 12, 30)


def _parse_xml_part(archive: zipfile.ZipFile, name: str | None) -> Element:
    return ElementTree.fromstring(archive.read(name)) if name else Element("absent")


def _iter_elements(
    archive: zipfile.ZipFile, name: str | None, tag: str
) -> Iterator[Element]:
    """Stream the ``tag`` elements of an XML part, which may be too large to load into memory."""
    for _, element in ElementTree.iterparse(archive.open(name)) if name else ():
        if element.tag.rpartition("}")[2] == tag:
            yield element
            element.clear()


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the archive paths of a part's relationship targets, keyed by both ID and type."""
    folder, name = posixpath.split(part)
    rels = {}
    for rel in _parse_xml_part(
        archive, posixpath.join(folder, "_rels", f"{name}.rels")
    ):
        target = posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        rels[rel.attrib["Id"]] = rels[posixpath.basename(rel.attrib["Type"])] = target
    return rels


def _find_date_styles(styles: Element) -> set[int]:
    date_formats = set(_DATE_FORMAT_IDS)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        format_id = int(custom_format.attrib["numFmtId"])
        code = custom_format.attrib["formatCode"]
        date_formats.discard(format_id)
        if re.search("[dmyhs]", _FORMAT_LITERALS.sub("", code), re.IGNORECASE):
            date_formats.add(format_id)
    cell_styles = enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
    return {
        index
        for index, style in cell_styles
        if int(style.get("numFmtId", 0)) in date_formats
    }


def _extract_rich_text(item: Element) -> str:
    runs = (*item.iterfind("{*}t"), *item.iterfind("{*}r/{*}t"))
    text = "".join(run.text or "" for run in runs)
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _column_index(address: str) -> int:
    letters = address.rstrip("0123456789")
    if not re.fullmatch("[A-Z]{1,3}", letters):
        raise ValueError(f"bad cell address {address!r}")
    return (
        sum(
            26**n * (ord(letter) - ord("A") + 1)
            for n, letter in enumerate(letters[::-1])
        )
        - 1
    )


def _format_to_nearest_second(timestamp: datetime) -> str:
    half_second = timedelta(milliseconds=500)
    max_timestamp = datetime.max.replace(tzinfo=timestamp.tzinfo) - half_second
    return (min(timestamp, max_timestamp) + half_second).isoformat(" ", "seconds")
