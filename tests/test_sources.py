import io
import zipfile

from parlake.sources import landed, sheets


def test_csv_records_quotes_bom_crlf():
    # Made-up file content for the test.
    text = '﻿a,b,c\r\n1,"x, y",\r\n2,"line\nbreak","say ""hi"""\r\n\r\nlast,,end\r\n'
    rows = landed.csv_records(text.encode("utf-8"))
    assert rows == [
        ["a", "b", "c"],
        ["1", "x, y", None],
        ["2", "line\nbreak", 'say "hi"'],
        [None],
        ["last", None, "end"],
    ]
    assert landed.csv_records(b"") == []


def _workbook() -> bytes:
    """A tiny made-up workbook: shared and inline strings, a sparse row, a date serial."""
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} {rel}><sheets><sheet name="P" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst {ns}><si><t>id</t></si><si><t>when</t></si><si><t>amt</t></si></sst>')
        z.writestr("xl/styles.xml", f'<styleSheet {ns}><numFmts><numFmt numFmtId="164" formatCode="yyyy-mm-dd"/></numFmts>'
                                    '<cellXfs><xf numFmtId="0"/><xf numFmtId="164"/></cellXfs></styleSheet>')
        z.writestr("xl/worksheets/sheet1.xml",
                   f'<worksheet {ns}><sheetData>'
                   '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c></row>'
                   '<row r="2"><c r="A2" t="inlineStr"><is><t>L1</t></is></c><c r="B2" s="1"><v>45828</v></c><c r="C2"><v>8020.00</v></c></row>'
                   '<row r="4"><c r="C4"><v>1.50</v></c></row>'
                   '</sheetData></worksheet>')
    return buf.getvalue()


def test_xlsx_rows():
    rows = landed.xlsx_rows(_workbook())
    assert rows == [
        (1, ["id", "when", "amt"]),
        (2, ["L1", "2025-06-20", "8020"]),
        (4, [None, None, "1.5"]),
    ]


def test_decoders_on_spark(spark):
    files = spark.createDataFrame(
        [("a.xlsx", _workbook()), ("bad.xlsx", b"not a zip"), ("c.csv", b"h1,h2\n1,2\n")],
        "path string, content binary",
    )
    x = landed.decode_xlsx(files.where("path like '%xlsx'")).collect()
    assert {(r.path, r.position) for r in x if r.error is None} == {("a.xlsx", 1), ("a.xlsx", 2), ("a.xlsx", 4)}
    assert [r.path for r in x if r.error is not None] == ["bad.xlsx"]
    c = landed.decode_csv(files.where("path like '%csv'")).collect()
    assert [(r.position, r.cells) for r in c] == [(1, ["h1", "h2"]), (2, ["1", "2"])]


def test_sheet_range_and_header(spark):
    # Made-up grids: a wide, long Sheet1 with a repeated header name, and a Notes tab.
    header = ["id", "name", "id"] + [f"c{i}" for i in range(30)]
    values = [header] + [[str(i), "", "dup"] for i in range(1, 1201)] + [["short"]]
    exports = spark.createDataFrame(
        [("g1", "Sheet1!A1:AG1202", values), ("g1", "Notes!A1:B2", [["x"], ["y"]])],
        "path string, range string, values array<array<string>>",
    )
    grid = sheets.scan_sheet_grid(exports)
    assert grid.count() == 1202 + 2
    kept = sheets.select_sheet_range(exports)
    assert kept.count() == 1000
    assert max(len(r.cells) for r in kept.collect()) == 26
    assert sheets.select_sheet_range(exports, max_rows=None, max_cols=None).count() == 1202
    rec = {r.position: r.record for r in sheets.promote_header(kept).collect()}
    assert rec[2]["id"] == "1" and rec[2]["name"] is None
    assert len(rec) == 999
