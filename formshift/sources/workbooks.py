"""Spreadsheet workbooks (``.xlsx``) as one table of sheet rows.

A mapping workbook holds several sheets; the one wanted is the first whose
name matches a pattern, and its header sits on a fixed row (row 2: row 1 is a
title). Spark has no spreadsheet source, so the files are read with the
``binaryFile`` source and their cells are pulled out inside the tasks with the
standard library (an ``.xlsx`` file is a zip of XML parts). Each workbook is
one input row, so workbooks spread over tasks the way files do; cells are
streamed with ``iterparse`` and emitted in batches, so a large sheet is never
held whole in a worker.

Header names are matched in any case and order. Where the caller doesn't name the
columns it wants, a first pass reads up to the header row of each workbook and
returns the different header names, which are the schema. Cells never pass
through a shuffle; nothing is pivoted or joined.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from datetime import datetime, timedelta
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_DOC_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

# Rows per Arrow batch sent back from a task.
BATCH_ROWS = 10_000

_REF = re.compile(r"([A-Z]+)(\d+)")

# Built-in number formats that show a date or a time.
DATE_FORMATS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
# What a format code shows literally: quoted text, escaped characters, colours and locales.
_LITERAL = re.compile(r'"[^"]*"|\\.|_.|\[(?!h+\]|m+\]|s+\])[^\]]*\]', re.I)


def column_index(ref: str) -> int:
    """1-based column of a cell reference such as ``B3`` (2) or ``AA10`` (27)."""
    m = _REF.match(ref)
    letters = m.group(1) if m else ref
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _text(el) -> str:
    """Text of a string item: its ``t``, or the ``t`` of each rich-text run
    (phonetic hints left out)."""
    t = el.find(f"{_MAIN}t")
    if t is not None:
        return t.text or ""
    return "".join(r.findtext(f"{_MAIN}t") or "" for r in el.findall(f"{_MAIN}r"))


def number_text(stored: str) -> str:
    """A stored number as text, a whole one without a decimal point."""
    number = float(stored)
    return str(int(number)) if number.is_integer() else stored


def date_text(serial: float, since_1904: bool = False) -> str:
    """The ISO text of a date that a cell stores as a number of days."""
    if since_1904:
        start = datetime(1904, 1, 1)
    else:
        # Day 60 is a 29 February 1900 that never was.
        start = datetime(1899, 12, 31) if serial < 60 else datetime(1899, 12, 30)
    return (start + timedelta(seconds=round(serial * 86_400))).isoformat()


class Workbook:
    """Read access to the sheets of one ``.xlsx`` file."""

    def __init__(self, content: bytes):
        self.zip = zipfile.ZipFile(io.BytesIO(content))
        self._strings = None
        self._date_styles = None
        self._since_1904 = False

    def sheets(self) -> list[tuple[str, str]]:
        """(sheet name, part path) in workbook order."""
        rels = ET.fromstring(self.zip.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{_PKG_REL}Relationship")}
        book = ET.fromstring(self.zip.read("xl/workbook.xml"))
        settings = book.find(f"{_MAIN}workbookPr")
        self._since_1904 = settings is not None and settings.get("date1904") in ("1", "true")
        out = []
        for s in book.iter(f"{_MAIN}sheet"):
            target = targets.get(s.get(f"{_DOC_REL}id"), "")
            path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
            out.append((s.get("name"), path))
        return out

    def strings(self) -> list[str]:
        if self._strings is None:
            try:
                root = ET.fromstring(self.zip.read("xl/sharedStrings.xml"))
                self._strings = [_text(si) for si in root.iter(f"{_MAIN}si")]
            except KeyError:
                self._strings = []
        return self._strings

    def date_styles(self) -> set[str]:
        """Numbers of the cell styles that show a date or a time."""
        if self._date_styles is None:
            self._date_styles = set()
            if "xl/styles.xml" in self.zip.namelist():
                root = ET.fromstring(self.zip.read("xl/styles.xml"))
                dates = {str(n) for n in DATE_FORMATS}
                for f in root.iter(f"{_MAIN}numFmt"):
                    if re.search("[ymdhs]", _LITERAL.sub("", f.get("formatCode", "")), re.I):
                        dates.add(f.get("numFmtId"))
                styles = root.find(f"{_MAIN}cellXfs")
                self._date_styles = {
                    str(i) for i, x in enumerate(styles if styles is not None else ()) if x.get("numFmtId") in dates}
        return self._date_styles

    def rows(self, part: str) -> Iterator[tuple[int, dict]]:
        """(row number, {column: text}) for each non-empty row, streamed."""
        strings = None
        row_no = 0
        with self.zip.open(part) as fh:
            for _, el in ET.iterparse(fh, events=("end",)):
                if el.tag != f"{_MAIN}row":
                    continue
                row_no = int(el.get("r")) if el.get("r") else row_no + 1
                cells = {}
                col = 0
                for c in el.iter(f"{_MAIN}c"):
                    col = column_index(c.get("r")) if c.get("r") else col + 1
                    kind = c.get("t", "n")
                    v = c.find(f"{_MAIN}v")
                    if kind == "inlineStr":
                        node = c.find(f"{_MAIN}is")
                        value = _text(node) if node is not None else None
                    elif v is None or v.text is None:
                        value = None
                    elif kind == "s":
                        if strings is None:
                            strings = self.strings()
                        value = strings[int(v.text)]
                    elif kind == "b":
                        value = "TRUE" if v.text.strip() == "1" else "FALSE"
                    elif kind == "d":
                        value = datetime.fromisoformat(v.text).isoformat()
                    elif kind == "n" and c.get("s") in self.date_styles():
                        value = date_text(float(v.text), self._since_1904)
                    elif kind == "n":
                        value = number_text(v.text)
                    else:
                        value = v.text
                    if value is not None:
                        cells[col] = value
                el.clear()
                if cells:
                    yield row_no, cells


def _first_sheet(book: Workbook, pattern: re.Pattern) -> tuple[str, str] | None:
    for name, part in book.sheets():
        if pattern.search(name):
            return name, part
    return None


def _headers(book: Workbook, part: str, header_row: int) -> dict[int, str]:
    """Column -> header name on the header row; blank headers are skipped and
    a repeated name gets ``_2``, ``_3`` … in column order."""
    for row_no, cells in book.rows(part):
        if row_no > header_row:
            break
        if row_no == header_row:
            seen: dict[str, int] = {}
            out = {}
            for col in sorted(cells):
                name = cells[col].strip()
                if not name:
                    continue
                seen[name] = seen.get(name, 0) + 1
                out[col] = name if seen[name] == 1 else f"{name}_{seen[name]}"
            return out
    return {}


def _header_pass(sheet_regex: str, header_row: int):
    pattern = re.compile(sheet_regex)

    def run(batches):
        for pdf in batches:
            out = []
            for file, content in zip(pdf["file"], pdf["content"]):
                book = Workbook(content)
                hit = _first_sheet(book, pattern)
                if hit is None:
                    continue
                for col, name in _headers(book, hit[1], header_row).items():
                    out.append((col, name))
            yield pd.DataFrame(out, columns=["col_pos", "name"])

    return run


def _row_pass(sheet_regex: str, header_row: int, columns: dict[str, str]):
    pattern = re.compile(sheet_regex)
    wanted = {header.lower(): name for header, name in columns.items()}
    names = list(columns.values())
    columns = ["file", "sheet", "row_pos", *names]

    def run(batches):
        buf = []
        for pdf in batches:
            for file, content in zip(pdf["file"], pdf["content"]):
                book = Workbook(content)
                hit = _first_sheet(book, pattern)
                if hit is None:
                    continue
                found = _headers(book, hit[1], header_row)
                heads = {col: wanted[name.lower()] for col, name in found.items() if name.lower() in wanted}
                for row_no, cells in book.rows(hit[1]):
                    if row_no <= header_row:
                        continue
                    rec = dict.fromkeys(names)
                    for col, value in cells.items():
                        if col in heads:
                            rec[heads[col]] = value
                    buf.append((file, hit[0], row_no, *[rec[n] for n in names]))
                    if len(buf) >= BATCH_ROWS:
                        yield pd.DataFrame(buf, columns=columns)
                        buf = []
        if buf:
            yield pd.DataFrame(buf, columns=columns)

    return run


def sheet_rows(
    files: DataFrame, sheet_regex: str, header_row: int = 2, columns: dict[str, str] | None = None
) -> DataFrame:
    """One row per non-empty sheet row below the header, from the first sheet of
    each workbook whose name matches ``sheet_regex``.

    ``files`` has ``file``, which names the workbook, and its bytes as ``content``.
    Returns ``file``, ``sheet``, ``row_pos`` (sheet row number) and a string column
    for each header. ``columns`` maps the wanted headers to column names; without
    it, every header found on ``header_row`` gives a column under its own name, in
    order of appearance. A workbook without a header leaves its column null.

    Texts come back verbatim, whole numbers without a decimal point, dates as ISO
    text such as ``2025-03-01T00:00:00``, booleans as ``TRUE`` or ``FALSE``.
    Workbooks without a matching sheet contribute nothing.
    """
    files = files.select("file", "content")
    if columns is None:
        heads = files.mapInPandas(_header_pass(sheet_regex, header_row), "col_pos long, name string")
        found = heads.groupBy(F.lower("name").alias("key")).agg(F.min(F.struct("col_pos", "name")).alias("at"))
        columns = {r["at"]["name"]: r["at"]["name"] for r in found.orderBy("at").collect()}
    schema = T.StructType(
        [files.schema["file"], T.StructField("sheet", T.StringType()), T.StructField("row_pos", T.LongType())]
        + [T.StructField(name, T.StringType()) for name in columns.values()]
    )
    return files.mapInPandas(_row_pass(sheet_regex, header_row, columns), schema)


def read_workbooks(
    spark: SparkSession,
    folder: str,
    sheet_regex: str,
    header_row: int = 2,
    glob: str = "*.xlsx",
    columns: dict[str, str] | None = None,
) -> DataFrame:
    """The sheet rows of all workbooks below ``folder``, as :func:`sheet_rows`
    gives them, with the file's name as ``file``."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select(F.element_at(F.split("path", "/"), -1).alias("file"), "content")
    )
    return sheet_rows(files, sheet_regex, header_row, columns)
