"""A landing batch: the manifest of sources and the rows each source delivers.

A batch is a manifest (``path, mime_type, target_table, load_seq``) plus where the
sources' rows can be found: staged CSV rows already split into cells, landed files
(CSV text or workbooks) and spreadsheet exports. For every manifest source this
module decides a reader, a route and a status, and yields its data rows in one
shape: ``source_path, target_table, load_seq, position, header, cells``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parlake.model import TABLES, Tables
from parlake.sources import landed, sheets

SHEET_MIME = "application/vnd.google-apps.spreadsheet"
CSV_MIME = "text/csv"
XLSX_MIME = "application/vnd.openxmlformats-officedocument.spreadsheetml.sheet"
READERS = {SHEET_MIME: "sheet", CSV_MIME: "csv", XLSX_MIME: "xlsx"}

# Load order of the warehouse tables: parents first.
LOAD_ORDER = {"borrower_table": 1, "loan_table": 2, "payment_schedule": 3, "loan_payment": 4}

# Positional layouts: the i-th cell of a row binds to the i-th name.
LAYOUTS = {
    "borrower_table": ["borrower_id", "state", "city", "zip_code", "created_at"],
    "loan_table": [
        "borrower_id", "loan_id", "date_of_release", "term", "interest_rate",
        "loan_amount", "downpayment", "payment_frequency", "maturity_date",
    ],
    "payment_schedule": ["loan_id", "schedule_id", "expected_payment_date", "expected_payment_amount"],
}
# Cells a positional header must have: the optional fifth borrower cell is not required.
REQUIRED_WIDTH = {"borrower_table": 4, "loan_table": 9, "payment_schedule": 4}
# Payment sources bind by header name. The source's date and amount headers are
# swapped: the Amount_paid cell holds the date and the Date_paid cell the amount.
PAYMENT_HEADERS = {
    "loan_id": "loan_id(fk)",
    "payment_id": "payment_id(pk)",
    "date_text": "Amount_paid",
    "amount_text": "Date_paid",
}
# Staged tables and their cell columns in file order.
STAGED = {
    "borrower_table": ("borrower_rows", LAYOUTS["borrower_table"]),
    "loan_table": ("loan_rows", LAYOUTS["loan_table"]),
    "payment_schedule": ("schedule_rows", LAYOUTS["payment_schedule"]),
    "loan_payment": ("payment_rows", ["loan_id_fk", "payment_id_pk", "amount_paid", "date_paid"]),
}
STAGED_HEADERS = {
    **{t: LAYOUTS[t] for t in LAYOUTS},
    "loan_payment": [PAYMENT_HEADERS[k] for k in ("loan_id", "payment_id", "date_text", "amount_text")],
}


@dataclass
class Batch:
    manifest: DataFrame
    staged: dict[str, DataFrame]
    landed_files: DataFrame
    sheet_exports: DataFrame
    tab: str = sheets.DEFAULT_TAB
    max_rows: int | None = sheets.DEFAULT_MAX_ROWS
    max_cols: int | None = sheets.DEFAULT_MAX_COLS

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, **kw) -> "Batch":
        t = Tables(spark, folder)
        return cls(
            manifest=t.source_manifest,
            staged={target: t.read(name) for target, (name, _) in STAGED.items()},
            landed_files=t.landed_files,
            sheet_exports=t.sheet_exports,
            **kw,
        )

    @classmethod
    def from_files(cls, manifest: DataFrame, folder: str, **kw) -> "Batch":
        """Sources read straight from the files below ``folder``, to which manifest paths are relative.

        Files are CSV text, workbooks, and spreadsheet exports as JSON: an object with a
        ``range`` and ``values`` (an array of rows), or an array of such objects.
        """
        spark = manifest.sparkSession
        files = landed.read_landed_files(spark, folder)
        grids = F.from_json(F.col("content").cast("string"), "array<struct<range:string,values:array<array<string>>>>")
        sheet_paths = manifest.where(F.col("mime_type") == SHEET_MIME).select("path")
        empty = {target: spark.createDataFrame([], ", ".join(["source_path string", "line_no bigint", *(f"{c} string" for c in cols)]))
                 for target, (_, cols) in STAGED.items()}
        return cls(manifest=manifest, staged=empty, landed_files=files,
                   sheet_exports=files.join(sheet_paths, "path", "left_semi").select("path", F.explode(grids).alias("g")).select("path", "g.*"), **kw)

    @property
    def spark(self) -> SparkSession:
        return self.manifest.sparkSession


def dispatch_by_mime(manifest: DataFrame) -> DataFrame:
    """The reader for each source: 'sheet', 'csv', 'xlsx', or NULL (skipped)."""
    reader = F.lit(None).cast("string")
    for mime, name in READERS.items():
        reader = F.when(F.col("mime_type") == mime, F.lit(name)).otherwise(reader)
    return manifest.select("path", "mime_type", reader.alias("reader"))


def route_to_table(manifest: DataFrame) -> DataFrame:
    """Whether each source targets a known warehouse table, and its load order."""
    order = F.lit(None).cast("int")
    for table, n in LOAD_ORDER.items():
        order = F.when(F.col("target_table") == table, F.lit(n)).otherwise(order)
    return manifest.select(
        "path", "target_table", "load_seq",
        F.col("target_table").isin(list(LOAD_ORDER)).alias("routed"),
        order.alias("load_order"),
    )


def _staged_rows(batch: Batch) -> DataFrame:
    out = None
    for target, (_, cols) in STAGED.items():
        df = batch.staged[target].select(
            F.col("source_path").alias("path"),
            F.lit(target).alias("staged_target"),
            F.col("line_no").cast("bigint").alias("position"),
            F.array(*[F.col(c).cast("string") for c in cols]).alias("cells"),
        )
        out = df if out is None else out.unionByName(df)
    return out


def _grid_rows(batch: Batch) -> DataFrame:
    """Kept grid rows; position is row_index + 1 and an empty cell reads as NULL."""
    kept = sheets.select_sheet_range(batch.sheet_exports, batch.tab, batch.max_rows, batch.max_cols)
    cells = F.transform("cells", lambda c: F.when(c != "", c))
    return kept.select("path", (F.col("row_index") + 1).cast("bigint").alias("position"), cells.alias("cells"))


def _landed_rows(batch: Batch, readers: DataFrame) -> DataFrame:
    files = batch.landed_files.select("path", "length", "content").join(
        readers.select("path", "reader"), "path", "inner"
    )
    csv_rows = landed.decode_csv(files.where(F.col("reader") == "csv"))
    xlsx_rows = landed.decode_xlsx(files.where(F.col("reader") == "xlsx"))
    return csv_rows.withColumn("kind", F.lit("csv")).unionByName(xlsx_rows.withColumn("kind", F.lit("xlsx")))


def _strip_bom(cells):
    return F.transform(cells, lambda c: F.regexp_replace(c, "^﻿", ""))


def source_rows(batch: Batch) -> DataFrame:
    """Every row read from every source, header rows included, with its source kind.

    Columns: path, kind ('staged', 'csv', 'xlsx', 'sheet'), position, cells, error.
    """
    readers = dispatch_by_mime(batch.manifest)
    staged = _staged_rows(batch).select(
        "path", F.lit("staged").alias("kind"), "position", "cells", F.lit(None).cast("string").alias("error")
    )
    grids = _grid_rows(batch).select(
        "path", F.lit("sheet").alias("kind"), "position", "cells", F.lit(None).cast("string").alias("error")
    )
    return staged.unionByName(grids).unionByName(_landed_rows(batch, readers).select(
        "path", "kind", "position", "cells", "error"
    ))


def _source_kinds(batch: Batch) -> DataFrame:
    """Per manifest source: reader, route and which kind of rows it is read from."""
    m = batch.manifest.join(dispatch_by_mime(batch.manifest).select("path", "reader"), "path", "left")
    m = m.join(route_to_table(batch.manifest).select("path", "routed", "load_order"), "path", "left")
    staged_paths = _staged_rows(batch).select("path").distinct().withColumn("is_staged", F.lit(True))
    landed_paths = batch.landed_files.select("path", F.col("length").alias("file_length"))
    raw_grids = (
        batch.sheet_exports.where(F.substring_index("range", "!", 1) == batch.tab)
        .select("path").distinct().withColumn("has_tab", F.lit(True))
    )
    m = (
        m.join(staged_paths, "path", "left")
        .join(landed_paths, "path", "left")
        .join(raw_grids, "path", "left")
    )
    landed_kind = F.col("file_length").isNotNull() & F.col("reader").isin("csv", "xlsx")
    kind = (
        F.when(F.col("is_staged"), F.lit("staged"))
        .when(landed_kind, F.col("reader"))
        .when(F.col("has_tab"), F.lit("sheet"))
    )
    return m.withColumn("kind", kind)


def _header_ok(target, header):
    width_ok = F.lit(False)
    for table, width in REQUIRED_WIDTH.items():
        width_ok = F.when(target == table, F.coalesce(F.size(header) >= width, F.lit(False))).otherwise(width_ok)
    names_ok = F.lit(True)
    for name in PAYMENT_HEADERS.values():
        names_ok = names_ok & F.coalesce(F.array_contains(header, name), F.lit(False))
    return F.when(target == "loan_payment", names_ok).otherwise(width_ok)


def read_sources(batch: Batch) -> DataFrame:
    """The rows each manifest source is read from (its chosen kind only).

    Columns: path, kind, position, cells, error. This is the expensive step (file
    decoding, grid explosion); callers that need it more than once write it once.
    """
    kinds = _source_kinds(batch)
    return source_rows(batch).join(kinds.select("path", "kind"), ["path", "kind"], "inner")


def classified_sources(batch: Batch, read: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Source statuses and the data rows of sources that load.

    ``read`` may hold the result of :func:`read_sources` already materialised.

    Returns ``(status, rows)``. ``status`` has one row per manifest source with
    path, target_table, mime_type, load_seq, reader, kind, load_order, status,
    n_rows, header. ``rows`` has the data rows of loaded sources: source_path,
    target_table, load_seq, load_order, position, header, cells.
    """
    kinds = _source_kinds(batch)
    mine = read if read is not None else read_sources(batch)
    staged_header = F.lit(None).cast("array<string>")
    for table, names in STAGED_HEADERS.items():
        staged_header = F.when(
            F.col("target_table") == table, F.array(*[F.lit(n) for n in names])
        ).otherwise(staged_header)
    facts = mine.groupBy("path").agg(
        F.max(F.col("error")).alias("error"),
        F.max(F.when(F.col("position") == 1, F.col("cells"))).alias("first_row"),
        F.count_if(F.col("position") > 1).alias("n_after_first"),
        F.count(F.col("position")).alias("n_positions"),
    )
    s = kinds.join(facts, "path", "left")
    header = F.when(F.col("kind") == "staged", staged_header).otherwise(_strip_bom(F.col("first_row")))
    s = s.withColumn("header", header)
    n_data = F.when(F.col("kind") == "staged", F.col("n_positions")).otherwise(F.col("n_after_first"))
    status = (
        F.when(~F.coalesce(F.col("routed"), F.lit(False)), F.lit("unknown_table"))
        .when(F.col("reader").isNull(), F.lit("unsupported"))
        .when(F.col("kind").isNull(), F.lit("missing"))
        .when((F.col("kind") == "xlsx") & F.col("error").isNotNull(), F.lit("unreadable"))
        .when(F.col("kind").isin("csv", "xlsx") & (F.col("file_length") == 0), F.lit("empty"))
        .when(~_header_ok(F.col("target_table"), F.col("header")), F.lit("bad_schema"))
        .when(F.coalesce(n_data, F.lit(0)) == 0, F.lit("empty"))
        .otherwise(F.lit("loaded"))
    )
    s = s.withColumn("status", status).withColumn(
        "n_rows", F.when(F.col("status") == "loaded", F.coalesce(n_data, F.lit(0))).otherwise(F.lit(0)).cast("bigint")
    )
    status_df = s.select(
        "path", "target_table", "mime_type", F.col("load_seq").cast("int").alias("load_seq"),
        "reader", "kind", "load_order", "status", "n_rows", "header",
    )
    loaded = status_df.where(F.col("status") == "loaded").select(
        "path", "kind", "target_table", "load_seq", "load_order", "header"
    )
    data = mine.join(loaded, ["path", "kind"], "inner").where(
        (F.col("kind") == "staged") | (F.col("position") > 1)
    ).select(
        F.col("path").alias("source_path"), "target_table", "load_seq", "load_order",
        "position", "header", "cells",
    )
    return status_df, data


def source_status(batch: Batch) -> DataFrame:
    status, _ = classified_sources(batch)
    return status.select("path", "target_table", "mime_type", "load_seq", "status", "n_rows")


def preview_rows(batch: Batch, n: int = 5) -> DataFrame:
    """The ``n`` lowest-position data rows of each loaded source, with its header.

    ``row_number() <= n`` plans as a window group limit, which keeps only n rows per
    source in each task before the shuffle, so a large source costs no more than a
    small one.
    """
    _, rows = classified_sources(batch)
    w = Window.partitionBy("source_path").orderBy("position")
    return (
        rows.withColumn("rn", F.row_number().over(w))
        .where(F.col("rn") <= n)
        .select("source_path", "position", "header", "cells")
    )


__all__ = [
    "Batch", "dispatch_by_mime", "route_to_table", "source_rows", "classified_sources",
    "source_status", "preview_rows", "LAYOUTS", "PAYMENT_HEADERS", "TABLES",
]
