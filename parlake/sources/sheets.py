"""Spreadsheet exports: cell grids exploded to rows, cut to a range, header promoted.

An export row is ``path, range ('Tab!A1:XN'), values (array of rows of cells)``.
Grids are exploded with ``posexplode``, so every grid row becomes a Spark row and
large grids spread over tasks like any other data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The range a sheet reader keeps by default: A1:Z1000, a header plus 999 rows.
DEFAULT_TAB = "Sheet1"
DEFAULT_MAX_ROWS = 1000
DEFAULT_MAX_COLS = 26


def scan_sheet_grid(exports: DataFrame) -> DataFrame:
    """One row per grid row: path, tab, row_index (0 is the header), cells as exported."""
    return exports.select(
        "path",
        F.substring_index("range", "!", 1).alias("tab"),
        F.posexplode("values").alias("row_index", "cells"),
    ).select("path", "tab", F.col("row_index").cast("int").alias("row_index"), "cells")


def select_sheet_range(
    exports: DataFrame,
    tab: str = DEFAULT_TAB,
    max_rows: int | None = DEFAULT_MAX_ROWS,
    max_cols: int | None = DEFAULT_MAX_COLS,
) -> DataFrame:
    """Rows of one tab within the first ``max_rows`` rows and ``max_cols`` columns.

    Pass ``None`` to keep every row or column.
    """
    grid = scan_sheet_grid(exports).where(F.col("tab") == tab)
    if max_rows is not None:
        grid = grid.where(F.col("row_index") < max_rows)
    cells = F.slice("cells", 1, max_cols) if max_cols is not None else F.col("cells")
    return grid.select("path", "row_index", cells.alias("cells"))


def promote_header(kept: DataFrame) -> DataFrame:
    """Map each data row's cells to the names in row 0 of its grid.

    Cells beyond the header's width are dropped, missing cells and empty cells are
    NULL, and a repeated header name keeps its leftmost cell. The header joins its
    body on ``path``: one header row per grid, so the join's build side is small.
    """
    header = kept.where(F.col("row_index") == 0).select("path", F.col("cells").alias("header"))
    body = kept.where(F.col("row_index") >= 1)
    j = body.join(header, "path", "inner")
    pairs = F.filter(
        F.transform(
            F.sequence(F.lit(1), F.greatest(F.size("header"), F.lit(1))),
            lambda i: F.struct(
                F.try_element_at("header", i).alias("k"),
                F.when(i <= F.size("cells"), F.try_element_at("cells", i)).alias("v"),
                i.alias("i"),
            ),
        ),
        lambda p: (F.size("header") > 0) & p["k"].isNotNull(),
    )
    firsts = F.filter(pairs, lambda p: F.array_position("header", p["k"]) == p["i"])
    record = F.map_from_entries(
        F.transform(firsts, lambda p: F.struct(p["k"], F.when(p["v"] != "", p["v"]).alias("v")))
    )
    return j.select(
        "path", (F.col("row_index") + 1).cast("bigint").alias("position"), record.alias("record")
    )
