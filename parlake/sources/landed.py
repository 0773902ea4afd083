"""Decoding landed files (CSV text and XLSX workbooks) into rows of text cells.

Landed files arrive as a binary file listing: ``path, modification_time, length,
content`` (the shape of ``spark.read.format("binaryFile")``). Spark has no reader
that takes file bytes from a column, so decoding runs on executors with
``mapInArrow``: each task decodes the files of its partition with the Python
standard library and emits one row per record. Work is spread by file, and large CSV
files are read in blocks by several tasks. Nothing passes through the driver.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import re
import sys
import zipfile
from decimal import Decimal, InvalidOperation
from urllib.parse import unquote, urlsplit
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parlake.sources.csv_blocks import decode_in_blocks

CELL_ROWS = "path string, position bigint, cells array<string>, error string"
ARROW_CELL_ROWS = pa.schema([
    ("path", pa.string()), ("position", pa.int64()),
    ("cells", pa.list_(pa.string())), ("error", pa.string()),
])

ROWS_PER_BATCH = 10_000
CSV_BLOCK = 16 << 20
BOM = "﻿"
XLSX_EPOCH = dt.date(1899, 12, 30)
MAIN_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"
# Built-in number formats that display dates (ECMA-376, part 1, 18.8.30).
BUILTIN_DATE_FORMATS = {14, 15, 16, 17, 18, 19, 20, 21, 22, 27, 30, 36, 45, 46, 47, 50, 57}


def read_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """The files below a folder: ``path`` (relative to it), ``modification_time``, ``length``, ``content``.

    Spark lists files of zero bytes but gives no row for them; here they have one, without a time.
    """
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    root = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(root)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    start = len(root.toUri().getPath().rstrip("/")) + 1
    listed = spark.createDataFrame([(unquote(urlsplit(f).path)[start:],) for f in files.inputFiles()], "path string")
    files = files.withColumnRenamed("modificationTime", "modification_time").withColumn(
        "path", F.expr(f"substring(path, {len(root.toString().rstrip('/')) + 2})"))
    empty = listed.join(files.select("path"), "path", "left_anti").select(
        "path", F.lit(None).cast("timestamp").alias("modification_time"), F.lit(0).cast("long").alias("length"),
        F.lit(b"").alias("content"))
    return files.unionByName(empty)


# CSV -------------------------------------------------------------------------------

BARE_CR, CR_STAND_IN = re.compile(r"\r(?!\n)"), "\uffff"

def csv_text(content: bytes, start: bool = True) -> str:
    """UTF-8 CSV text as the reader takes it; the ``start`` of a file may hold a byte-order mark, which is dropped."""
    text = content.decode("utf-8", errors="replace")
    if start and text.startswith(BOM):
        text = text[1:]
    # The reader would end a record at a bare CR too: a noncharacter stands in for it.
    return BARE_CR.sub(CR_STAND_IN, text)


def csv_cells(fields: list[str]) -> list[str | None]:
    """A record's fields as cells: empty ones become None."""
    return [f.replace(CR_STAND_IN, "\r") if f != "" else None for f in fields or [""]]


def csv_records(content: bytes) -> list[list[str | None]]:
    """Split UTF-8 CSV text into records of fields; empty fields become None.

    Records end at LF or CRLF outside double quotes; quoted fields may hold commas,
    line ends and doubled quotes. A leading byte-order mark is dropped.
    """
    csv.field_size_limit(sys.maxsize)
    return [csv_cells(fields) for fields in csv.reader(io.StringIO(csv_text(content), newline=""), strict=False)]


def _decoded(batches, decode):
    """Arrow batches of files in, Arrow batches of (path, position, cells, error) out.

    Each file is decoded on its own and leaves in batches of at most ``ROWS_PER_BATCH`` rows.
    """
    for rb in batches:
        for path, content in zip(rb.column("path"), rb.column("content")):
            error = None
            try:
                rows = decode(content.as_py())
            except Exception as exc:  # a file that cannot be decoded is reported, not fatal
                rows, error = [(None, None)], f"{type(exc).__name__}: {exc}"
            for at in range(0, len(rows), ROWS_PER_BATCH):
                positions, cells = zip(*rows[at:at + ROWS_PER_BATCH])
                n = len(positions)
                yield pa.RecordBatch.from_pydict(
                    {"path": [path.as_py()] * n, "position": positions, "cells": cells, "error": [error] * n},
                    schema=ARROW_CELL_ROWS,
                )


def _csv_numbered(content: bytes):
    return list(enumerate(csv_records(content), start=1))


def _decode_csv_batches(batches):
    return _decoded(batches, _csv_numbered)


def decode_csv(files: DataFrame, block: int = CSV_BLOCK) -> DataFrame:
    """One row per CSV record of each file: path, position (1-based), cells.

    Files longer than ``block`` bytes are read in blocks, by as many tasks as they have. They are
    looked for by the listing's ``length``, so no content is read for that.
    """
    if "length" not in files.columns or files.where(F.col("length") > block).isEmpty():
        return files.select("path", "content").mapInArrow(_decode_csv_batches, CELL_ROWS)
    large = decode_in_blocks(files.where(F.col("length") > block), block, csv_text, csv_cells, ROWS_PER_BATCH)
    small = files.where(F.col("length") <= block).select("path", "content").mapInArrow(_decode_csv_batches, CELL_ROWS)
    return small.unionByName(large.withColumn("error", F.lit(None).cast("string")))


# XLSX ------------------------------------------------------------------------------

_REF = re.compile(r"^([A-Z]+)(\d+)$")


def _column_number(ref: str) -> int:
    letters = _REF.match(ref).group(1)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _text_of(node) -> str:
    """Concatenated text of a string item, including rich-text runs but no phonetic guides."""
    own = [node, *node.iter(f"{MAIN_NS}r")]
    return "".join(t.text or "" for part in own for t in part.findall(f"{MAIN_NS}t"))


def _is_date_format(code: str) -> bool:
    cleaned = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code.lower())
    return bool(re.search(r"[dmy]", cleaned)) and "general" not in cleaned


def _number_text(value: str) -> str:
    try:
        d = Decimal(value)
    except InvalidOperation:
        return value
    text = format(d.normalize(), "f")
    return "0" if text in ("-0", "") else text


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    names = set(z.namelist())
    try:
        wb = ElementTree.fromstring(z.read("xl/workbook.xml"))
        sheet = next(wb.iter(f"{MAIN_NS}sheet"))
        rid = sheet.get(f"{REL_NS}id")
        rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        for rel in rels.iter(f"{PKG_REL_NS}Relationship"):
            if rel.get("Id") == rid:
                target = rel.get("Target").lstrip("/")
                path = target if target.startswith("xl/") else f"xl/{target}"
                if path in names:
                    return path
    except (KeyError, StopIteration, ElementTree.ParseError):
        pass
    sheets = sorted(n for n in names if n.startswith("xl/worksheets/sheet"))
    if not sheets:
        raise KeyError("workbook has no worksheet")
    return sheets[0]


def xlsx_rows(content: bytes) -> list[tuple[int, list[str | None]]]:
    """Rows of the first worksheet as (sheet row number, cells from column A)."""
    z = zipfile.ZipFile(io.BytesIO(content))
    shared: list[str] = []
    if "xl/sharedStrings.xml" in z.namelist():
        sst = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
        shared = [_text_of(si) for si in sst.iter(f"{MAIN_NS}si")]
    date_styles: set[int] = set()
    if "xl/styles.xml" in z.namelist():
        styles = ElementTree.fromstring(z.read("xl/styles.xml"))
        custom = {int(f.get("numFmtId")): f.get("formatCode", "") for f in styles.iter(f"{MAIN_NS}numFmt")}
        xfs = styles.find(f"{MAIN_NS}cellXfs")
        for i, xf in enumerate(xfs if xfs is not None else []):
            fmt = int(xf.get("numFmtId", "0"))
            if fmt in BUILTIN_DATE_FORMATS or (fmt in custom and _is_date_format(custom[fmt])):
                date_styles.add(i)
    sheet = ElementTree.fromstring(z.read(_first_sheet_path(z)))
    rows = []
    for row in sheet.iter(f"{MAIN_NS}row"):
        cells: dict[int, str | None] = {}
        next_col = 1
        for c in row.iter(f"{MAIN_NS}c"):
            ref = c.get("r")
            col = _column_number(ref) if ref and _REF.match(ref) else next_col
            next_col = col + 1
            kind = c.get("t", "n")
            v = c.find(f"{MAIN_NS}v")
            raw = v.text if v is not None else None
            if kind == "s":
                value = shared[int(raw)] if raw is not None else None
            elif kind == "inlineStr":
                node = c.find(f"{MAIN_NS}is")
                value = _text_of(node) if node is not None else None
            elif kind in ("str", "b", "e"):
                value = raw
            elif raw is None:
                value = None
            elif int(c.get("s", "0")) in date_styles:
                value = (XLSX_EPOCH + dt.timedelta(days=int(float(raw)))).isoformat()
            else:
                value = _number_text(raw)
            cells[col] = value if value != "" else None
        if not cells:
            continue
        number = int(row.get("r")) if row.get("r") else (rows[-1][0] + 1 if rows else 1)
        width = max(cells)
        rows.append((number, [cells.get(i) for i in range(1, width + 1)]))
    return rows


def _decode_xlsx_batches(batches):
    return _decoded(batches, xlsx_rows)


def decode_xlsx(files: DataFrame) -> DataFrame:
    """One row per non-empty row of each workbook's first sheet, or one error row."""
    return files.select("path", "content").mapInArrow(_decode_xlsx_batches, CELL_ROWS)
