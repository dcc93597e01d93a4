"""The workbook reader on small workbooks written here by hand."""

import io
import os
import tempfile
import zipfile

import pytest

from formshift.jobs.rules import MAPPING_HEADERS, TARGET_HEADERS
from formshift.operators.rules import build_rule_documents, decision_status
from formshift.sources import flatten_rule_documents, sheet_rows
from formshift.sources.workbooks import column_index, date_text, number_text, read_workbooks

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def workbook(sheets, shared=(), styles=""):
    """An .xlsx file from (sheet name, sheetData XML) pairs and shared strings."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        names = "".join(f'<sheet name="{n}" sheetId="{i}" r:id="rId{i}"/>' for i, (n, _) in enumerate(sheets, 1))
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>{names}</sheets></workbook>')
        rels = "".join(f'<Relationship Id="rId{i}" Target="worksheets/s{i}.xml"/>' for i in range(1, len(sheets) + 1))
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{PKG}">{rels}</Relationships>')
        for i, (_, data) in enumerate(sheets, 1):
            z.writestr(f"xl/worksheets/s{i}.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{data}</sheetData></worksheet>')
        if styles:
            z.writestr("xl/styles.xml", f'<styleSheet xmlns="{MAIN}">{styles}</styleSheet>')
        if shared:
            items = "".join(f"<si><t>{s}</t></si>" for s in shared)
            z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{items}</sst>')
    return buf.getvalue()


def test_column_letters():
    assert [column_index(r) for r in ("A1", "Z9", "AA10", "AZ3", "BA1")] == [1, 26, 27, 52, 53]


def test_first_matching_sheet_with_header_on_row_two(spark):
    folder = tempfile.mkdtemp(prefix="run-xlsx-")
    # Made-up cells: shared and inline strings, numbers, booleans, rich text, a
    # row without references, blank and repeated header names, an empty row.
    mapping = (
        '<row r="1"><c r="A1" t="s"><v>0</v></c></row>'
        '<row r="2"><c r="A2" t="s"><v>1</v></c><c r="B2" t="s"><v>2</v></c><c r="C2" t="inlineStr"><is><t/></is></c>'
        '<c r="D2" t="s"><v>2</v></c></row>'
        '<row r="3"><c r="A3" t="s"><v>3</v></c><c r="B3" t="b"><v>0</v></c><c r="C3"><v>7</v></c>'
        '<c r="D3"><v>2.5</v></c></row>'
        '<row><c t="inlineStr"><is><r><t>ri</t></r><r><t>ch</t></r></is></c><c t="str"><v>x</v></c></row>'
        '<row r="9"><c r="B9"/></row>'
    )
    with open(os.path.join(folder, "a.xlsx"), "wb") as fh:
        fh.write(workbook([("Cover", '<row r="1"><c r="A1" t="inlineStr"><is><t>c</t></is></c></row>'),
                           ("Template Mappings", mapping)], ["title", "name", "v", " padded "]))
    with open(os.path.join(folder, "b.xlsx"), "wb") as fh:
        fh.write(workbook([("Other", '<row r="2"><c r="A2" t="inlineStr"><is><t>h</t></is></c></row>')]))
    df = read_workbooks(spark, folder, "Mappings")
    assert df.columns == ["file", "sheet", "row_pos", "name", "v", "v_2"]
    assert sorted(tuple(r) for r in df.collect()) == [
        ("a.xlsx", "Template Mappings", 3, " padded ", "FALSE", "2.5"),
        ("a.xlsx", "Template Mappings", 4, "rich", "x", None),
    ]


def test_absolute_part_paths_and_no_shared_strings(spark):
    folder = tempfile.mkdtemp(prefix="run-xlsx-")
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>'
                   '<sheet name="Data Mappings" sheetId="1" r:id="rId7"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   f'<Relationships xmlns="{PKG}"><Relationship Id="rId7" Target="/xl/worksheets/data.xml"/></Relationships>')
        z.writestr("xl/worksheets/data.xml", f'<worksheet xmlns="{MAIN}"><sheetData>'
                   '<row r="2"><c r="B2" t="inlineStr"><is><t>code</t></is></c></row>'
                   '<row r="3"><c r="B3"><v>12</v></c></row>'
                   "</sheetData></worksheet>")
    with open(os.path.join(folder, "abs.xlsx"), "wb") as fh:
        fh.write(buf.getvalue())
    rows = [tuple(r) for r in read_workbooks(spark, folder, "Mappings").collect()]
    assert rows == [("abs.xlsx", "Data Mappings", 3, "12")]


@pytest.mark.parametrize("serial, text", [
    (45717, "2025-03-01T00:00:00"), (45717.75, "2025-03-01T18:00:00"), (61, "1900-03-01T00:00:00"), (1, "1900-01-01T00:00:00")])
def test_dates_are_days_since_1900(serial, text):
    assert date_text(serial) == text


def test_whole_numbers_have_no_decimal_point():
    assert [number_text(x) for x in ("7", "7.0", "1E2", "2.5", "-3")] == ["7", "7", "100", "2.5", "-3"]
    assert date_text(0.0, since_1904=True) == "1904-01-01T00:00:00"


def cells(row, values):
    """A sheet row; a pair holds a number and its style, None leaves a cell out."""
    def cell(ref, v):
        if isinstance(v, tuple):
            return f'<c r="{ref}" s="{v[1]}"><v>{v[0]}</v></c>'
        return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{v}</t></is></c>'

    return f'<row r="{row}">' + "".join(cell(f"{chr(65 + i)}{row}", v) for i, v in enumerate(values) if v is not None) + "</row>"


def test_filled_in_workbook_gives_rule_documents(spark):
    # Made-up sheets: headers in other cases and another order, a date in a value
    # and a note, a number format that only looks like a date ("days" in quotes).
    styles = (
        '<numFmts><numFmt numFmtId="164" formatCode="yyyy\\-mm"/><numFmt numFmtId="165" formatCode="0 &quot;days&quot;"/></numFmts>'
        '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>')
    heads = ["TARGET DATA ELEMENT", "source data element", "Mapping Type", "Source value", "Target value", "Notes and discussion points"]
    mapping = cells(1, ["A1"]) + cells(2, heads) + "".join([
        cells(3, ["B ", "A", "Conformity", (45717, 1), "x", (45717, 2)]),
        cells(4, ["B ", "A", "Response LEVELS", (1, 3), "&lt;BLANK&gt;", " said_x000D_ "]),
        cells(5, ["B", "A", "Conformity", "the sheet's B has a space", "x"]),
        cells(6, [None, "A", "Conformity", "no target", "x"])])
    target = cells(2, ["Field label", "Target data element name"]) + cells(3, ["label", "B "])
    books = [
        (7, workbook([("A1 Target Fields", target), ("Template Mappings", mapping)], styles=styles)),
        (8, workbook([("A1 Target Fields", target)]))]
    files = spark.createDataFrame([(i, bytearray(b)) for i, b in books], "file long, content binary")
    mappings = sheet_rows(files, "^Template Mappings$", columns=MAPPING_HEADERS)
    assert mappings.columns[3:] == list(MAPPING_HEADERS.values())
    docs = build_rule_documents(mappings, sheet_rows(files, "Target Fields$", columns=TARGET_HEADERS))
    rows = flatten_rule_documents(docs).orderBy("entry_pos").select(
        "file", "source", "target", "entry_pos", "kind", "source_value", "target_value", "note").collect()
    assert [tuple(r) for r in rows] == [
        ("7_mappings.json", "A", "B", 1, "Conformity", "2025-03-01T00:00:00", "x", "2025-03-01T00:00:00"),
        ("7_mappings.json", "A", "B", 2, "Response LEVELS", "1", "", "said")]


def test_headers_that_differ_in_case_fill_one_column(spark):
    books = [workbook([("Mappings", cells(2, [head]) + cells(3, ["x"]))]) for head in ("Code", "CODE")]
    files = spark.createDataFrame([(str(i), bytearray(b)) for i, b in enumerate(books)], "file string, content binary")
    rows = sheet_rows(files, "Mappings")
    assert len(rows.columns) == 4 and {r[3] for r in rows.collect()} == {"x"}


def test_decisions_are_open_changed_or_adopted(spark):
    schema = "file int, source_element string, target_element string, mapping_type string, source_value string, target_value string"
    mappings = spark.createDataFrame([(1, "a", "b", "L", "1", "2"), (1, "A", "B", "L", "1", "3"), (1, "A", "C", "L", None, None)], schema)
    decisions = [(1, "A", "B", "L", "1", "3"), (1, "A", "B", "L", "1", "4"), (1, "A", "B", "L", "1", None),
                 (1, "A", "B", "M", "1", "3"), (1, "a", "c", "L", None, None), (2, "A", "B", "L", "1", "3")]
    found = decision_status(spark.createDataFrame(decisions, schema), mappings).collect()
    assert {tuple(r)[:-1]: r.status for r in found} == dict(
        zip(decisions, ["adopted", "changed", "changed", "open", "adopted", "open"]))
