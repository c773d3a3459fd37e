"""Helpers for building minimal XLSX workbooks in tests."""

import io
import zipfile
from datetime import datetime
from string import ascii_uppercase
from xml.sax.saxutils import escape

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_STYLES_XML = f"""<styleSheet {_MAIN_XMLNS}><numFmts><numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd"/>
<numFmt numFmtId="165" formatCode="[Red]0.0 &quot;days&quot;"/></numFmts><cellXfs><xf numFmtId="0"/>
<xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>"""


def workbook(rows):
    """Return XLSX bytes with rows of Python values in the first sheet; None leaves a cell empty."""
    return workbook_from_xml(
        "".join(_row_xml(row_no, row) for row_no, row in enumerate(rows, start=1))
    )


def workbook_from_xml(rows_xml, shared_strings_xml="", properties_xml=""):
    """Build XLSX bytes from XML. The first sheet is stored as sheet2.xml to test sheet resolution."""
    sheets_xml = '<sheet name="rows" r:id="second"/><sheet name="about" r:id="first"/>'
    parts = {
        "_rels/.rels": _relationships_xml(book=("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": (
            f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NAMESPACE}">{properties_xml}<sheets>{sheets_xml}</sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": _relationships_xml(
            first=("worksheet", "worksheets/sheet1.xml"),
            second=("worksheet", "/xl/worksheets/sheet2.xml"),
            styles=("styles", "styles.xml"),
            shared=("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": _sheet_xml(
            f'<row r="1">{_cell_xml("A1", "decoy")}</row>'
        ),
        "xl/worksheets/sheet2.xml": _sheet_xml(rows_xml),
        "xl/styles.xml": _STYLES_XML,
        "xl/sharedStrings.xml": f"<sst {_MAIN_XMLNS}>{shared_strings_xml}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def _sheet_xml(rows_xml):
    return f"<worksheet {_MAIN_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>"


def _relationships_xml(**relationships):
    elements_xml = "".join(
        f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NAMESPACE}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in relationships.items()
    )
    return f"<Relationships>{elements_xml}</Relationships>"


def _row_xml(row_no, values):
    cells = (
        _cell_xml(f"{ascii_uppercase[col_index]}{row_no}", value)
        for col_index, value in enumerate(values)
    )
    return f'<row r="{row_no}">{"".join(cells)}</row>'


def _cell_xml(address, value):
    if value is None:
        return ""
    if isinstance(value, bool):
        return f'<c r="{address}" t="b"><v>{int(value)}</v></c>'
    if isinstance(value, datetime):
        serial_date = (value - datetime(1899, 12, 30)).total_seconds() / 86400
        return f'<c r="{address}" s="1"><v>{serial_date}</v></c>'
    if isinstance(value, str):
        text = escape(value, {"\r": "&#13;"})
        return f'<c r="{address}" t="inlineStr"><is><t>{text}</t></is></c>'
    return f'<c r="{address}"><v>{value}</v></c>'
