"""Minimal reading and writing of .xlsx workbooks (cell values only).

A workbook is a zip of XML parts.  Reading streams the cells of the first sheet
in workbook order, each with its place, its text and what kind of value it is;
shared and inline strings, booleans, cached formula results and the date styles
and date systems of numbers are understood.  What the values mean is left to the
caller.  Writing produces one sheet of inline strings and numbers.  These helpers
run inside Spark tasks, one file per call.
"""

from __future__ import annotations

import io
import re
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree as ET

NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"

# Rows of one sheet, header included.
MAX_SHEET_ROWS = 1_048_576

# Built-in number formats that display dates.
_DATE_FORMAT_IDS = set(range(14, 23)) | set(range(45, 48)) | set(range(27, 37)) | set(range(50, 59))
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")


class WorkbookError(ValueError):
    """The file is not a readable workbook."""


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _column_letters(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def _text(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{NS}t"))


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    sheet = wb.find(f"{NS}sheets/{NS}sheet")
    if sheet is None:
        raise WorkbookError("workbook has no sheet")
    rid = sheet.get(f"{REL_NS}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{PKG_REL_NS}Relationship"):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else "xl/" + target
    raise WorkbookError("first sheet not found")


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    if "xl/styles.xml" not in z.namelist():
        return set()
    styles = ET.fromstring(z.read("xl/styles.xml"))
    custom = {}
    for fmt in styles.iter(f"{NS}numFmt"):
        code = re.sub(r'"[^"]*"|\[[^\]]*\]', "", fmt.get("formatCode", "")).lower()
        custom[int(fmt.get("numFmtId"))] = bool(re.search(r"[dmy]", code))
    xfs = styles.find(f"{NS}cellXfs")
    out = set()
    if xfs is not None:
        for i, xf in enumerate(xfs.findall(f"{NS}xf")):
            fid = int(xf.get("numFmtId", "0"))
            if fid in _DATE_FORMAT_IDS or custom.get(fid):
                out.add(i)
    return out


# What a cell holds: text, a number, or a number shown as a date, counted from 1900 or from 1904.
TEXT, NUMBER, DATE_1900, DATE_1904 = "text", "number", "date1900", "date1904"


def _cell_value(cell: ET.Element, shared: list[str], date_styles: set[int], date_kind: str) -> tuple[str, str | None]:
    """Kind and text of a cell; the text is None or empty if it has no value."""
    kind, value = cell.get("t", "n"), cell.findtext(f"{NS}v")
    if kind == "inlineStr":
        held = cell.find(f"{NS}is")
        return TEXT, None if held is None else _text(held)
    if value is None or kind == "e":
        return TEXT, None
    if kind == "s":
        return TEXT, shared[int(value)]
    if kind == "b":
        return TEXT, "1" if value.strip() in ("1", "true") else "0"
    if kind == "n":
        return (date_kind if int(cell.get("s", "0")) in date_styles else NUMBER), value
    return TEXT, value


def first_sheet_cells(data: bytes) -> Iterator[tuple[int, int, str, str]]:
    """Row (from 1), column (from 0), kind and text of every cell with a value, in sheet order.

    The sheet is read as a stream, so only one row of it is held at a time.
    """
    try:
        z = zipfile.ZipFile(io.BytesIO(data))
        sheet_path = _first_sheet_path(z)
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            shared = [_text(si) for si in ET.fromstring(z.read("xl/sharedStrings.xml")).findall(f"{NS}si")]
        date_styles = _date_styles(z)
        properties = ET.fromstring(z.read("xl/workbook.xml")).find(f"{NS}workbookPr")
        date_kind = DATE_1904 if properties is not None and properties.get("date1904") in ("1", "true") else DATE_1900
        row_number = 0
        with z.open(sheet_path) as sheet:
            for _, row in ET.iterparse(sheet):
                if row.tag != f"{NS}row":
                    continue
                row_number = int(row.get("r") or row_number + 1)
                column = -1
                for cell in row.findall(f"{NS}c"):
                    place = _CELL_REF.match(cell.get("r") or "")
                    column = _column_index(place[1]) if place else column + 1
                    kind, value = _cell_value(cell, shared, date_styles, date_kind)
                    if value:
                        yield row_number, column, kind, value
                row.clear()
    except (zipfile.BadZipFile, zlib.error, ET.ParseError, EOFError, KeyError, IndexError, ValueError, NotImplementedError) as e:
        raise WorkbookError(str(e)) from e


def _xml_text(s: str) -> str:
    s = re.sub(r"[\x00-\x08\x0b\x0c\x0e-\x1f]", "", s)
    return s.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;")


def write_sheet(headers: list[str], rows: list[list]) -> bytes:
    """A one-sheet workbook: a header row, then ``rows``.  Strings are inline
    strings, ints and floats numbers, None an empty cell."""
    if len(rows) + 1 > MAX_SHEET_ROWS:
        raise WorkbookError("too many rows for one sheet")
    parts = ['<?xml version="1.0" encoding="UTF-8" standalone="yes"?>',
             f'<worksheet xmlns="{NS[1:-1]}"><sheetData>']
    for r, values in enumerate([headers, *rows], start=1):
        parts.append(f'<row r="{r}">')
        for i, v in enumerate(values):
            if v is None:
                continue
            ref = f"{_column_letters(i)}{r}"
            if isinstance(v, bool):
                parts.append(f'<c r="{ref}" t="b"><v>{int(v)}</v></c>')
            elif isinstance(v, (int, float)):
                parts.append(f'<c r="{ref}"><v>{v}</v></c>')
            else:
                parts.append(f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{_xml_text(str(v))}</t></is></c>')
        parts.append("</row>")
    parts.append("</sheetData></worksheet>")
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr(
            "[Content_Types].xml",
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
            '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
            '<Default Extension="xml" ContentType="application/xml"/>'
            '<Override PartName="/xl/workbook.xml" '
            'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
            '<Override PartName="/xl/worksheets/sheet1.xml" '
            'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
            "</Types>",
        )
        z.writestr(
            "_rels/.rels",
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            f'<Relationships xmlns="{PKG_REL_NS[1:-1]}">'
            '<Relationship Id="rId1" '
            'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" '
            'Target="xl/workbook.xml"/></Relationships>',
        )
        z.writestr(
            "xl/workbook.xml",
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            f'<workbook xmlns="{NS[1:-1]}" xmlns:r="{REL_NS[1:-1]}">'
            '<sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>',
        )
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            f'<Relationships xmlns="{PKG_REL_NS[1:-1]}">'
            '<Relationship Id="rId1" '
            'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" '
            'Target="worksheets/sheet1.xml"/></Relationships>',
        )
        z.writestr("xl/worksheets/sheet1.xml", "".join(parts))
    return buf.getvalue()
