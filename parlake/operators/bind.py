"""Binding source cells to warehouse columns, and conforming them to column types.

Borrower, loan and schedule sources bind by position: the i-th cell goes to the
i-th name of the layout, whatever the header says. Payment sources bind by header
name, and their date and amount headers are swapped in the source, so every row is
repaired as it is bound.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parlake.functions.conform import (
    conform_decimal,
    conform_int,
    conform_text,
    parse_mixed_date,
    parse_timestamp_text,
)
from parlake.model import TABLES
from parlake.sources.batch import LAYOUTS, PAYMENT_HEADERS

ROW_ID = ["source_path", "load_seq", "position"]


def _cell(i: int) -> Column:
    value = F.when(F.size("cells") >= i, F.try_element_at("cells", F.lit(i)))
    return F.when(value != "", value)


def _named_cell(name: str) -> Column:
    idx = F.array_position("header", name)
    value = F.when(idx > 0, F.try_element_at("cells", idx.cast("int")))
    return F.when(value != "", value)


def bind_rows(rows: DataFrame, target: str) -> DataFrame:
    """Wide bound text columns for one target table's data rows."""
    mine = rows.where(F.col("target_table") == target)
    if target == "loan_payment":
        cols = [_named_cell(h).alias(k) for k, h in PAYMENT_HEADERS.items()]
    else:
        cols = [_cell(i + 1).alias(name) for i, name in enumerate(LAYOUTS[target])]
    return mine.select(*ROW_ID, *cols)


def bind_by_position(rows: DataFrame) -> DataFrame:
    """Long form of positional binding: one row per data row and layout column."""
    out = None
    for target, names in LAYOUTS.items():
        mine = rows.where(F.col("target_table") == target).select(
            "source_path", "position",
            F.explode(
                F.array(*[F.struct(F.lit(n).alias("column_name"), _cell(i + 1).alias("value"))
                          for i, n in enumerate(names)])
            ).alias("b"),
        )
        df = mine.select("source_path", "position", "b.column_name", "b.value")
        out = df if out is None else out.unionByName(df)
    return out


def bind_by_name(rows: DataFrame) -> DataFrame:
    """Payment cells chosen by header name, with the swapped date and amount repaired."""
    return bind_rows(rows, "loan_payment").select(
        "source_path", "position", "loan_id", "payment_id", "date_text", "amount_text"
    )


def conform_rows(bound: DataFrame, target: str, load_ts, mode: str = "null") -> DataFrame:
    """Typed warehouse columns from bound text, plus the row identity columns.

    Text is cut to its declared length (empty is NULL); numbers and dates that do not
    parse become NULL (or, in ``coerce`` mode, the nearest value); the row stays.
    ``created_at`` is the run's ``load_ts``, except for borrowers whose fifth cell is
    a valid timestamp.
    """
    t = TABLES[target]
    # Written as UTC text, so that the clock zone of the driver's machine plays no part.
    utc = load_ts.astimezone(dt.timezone.utc).replace(tzinfo=None) if load_ts.tzinfo else load_ts
    ts, local_ts = F.lit(f"{utc}Z").cast("timestamp"), F.lit(str(utc)).cast("timestamp_ntz")
    txt = {c: conform_text(c, n) for c, n in t.lengths.items() if c in bound.columns}
    if target == "borrower_table":
        cols = [
            txt["borrower_id"].alias("borrower_id"), txt["state"].alias("state"),
            txt["city"].alias("city"), txt["zip_code"].alias("zip_code"),
            F.coalesce(parse_timestamp_text("created_at"), local_ts).alias("created_at"),
        ]
    elif target == "loan_table":
        cols = [
            txt["loan_id"].alias("loan_id"), txt["borrower_id"].alias("borrower_id"),
            parse_mixed_date("date_of_release").alias("date_of_release"),
            conform_int("term", mode).alias("term"),
            conform_decimal("interest_rate", 5, 2, mode).alias("interest_rate"),
            conform_decimal("loan_amount", 25, 2, mode).alias("loan_amount"),
            conform_decimal("downpayment", 25, 2, mode).alias("downpayment"),
            txt["payment_frequency"].alias("payment_frequency"),
            parse_mixed_date("maturity_date").alias("maturity_date"),
            local_ts.alias("created_at"),
        ]
    elif target == "payment_schedule":
        cols = [
            txt["schedule_id"].alias("schedule_id"), txt["loan_id"].alias("loan_id"),
            parse_mixed_date("expected_payment_date").alias("expected_payment_date"),
            conform_decimal("expected_payment_amount", 15, 2, mode).alias("expected_payment_amount"),
            local_ts.alias("created_at"),
        ]
    else:
        cols = [
            conform_text("loan_id", 255).alias("loan_id"),
            conform_text("payment_id", 255).alias("payment_id"),
            conform_decimal("amount_text", 15, 4, mode).alias("amount_paid"),
            parse_mixed_date("date_text").alias("date_paid"),
            ts.alias("created_at"),
        ]
    return bound.select(*ROW_ID, *cols)
