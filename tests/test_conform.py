import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from parlake.functions import conform as C


def _one_col(spark, values):
    return spark.createDataFrame([(v,) for v in values], "s string")


def test_mixed_dates(spark):
    cases = {
        "2022-02-05": dt.date(2022, 2, 5), "2/5/2022": dt.date(2022, 2, 5),
        "5 Feb 2022": dt.date(2022, 2, 5), " 5 feb 2022 ": dt.date(2022, 2, 5),
        "06/05/2025 00:00:00": dt.date(2025, 6, 5), "5 JUN 2025": dt.date(2025, 6, 5),
        "2/29/2023": None, "2024-02-30": None, "0000-00-00": None, "TBD": None,
        "5000": None, "45123": None, "2024-2-5": None, "2/29/2024": dt.date(2024, 2, 29),
    }
    got = dict(_one_col(spark, list(cases)).select("s", C.parse_mixed_date("s")).collect())
    assert got == cases


def test_numbers_null_and_coerce(spark):
    df = _one_col(spark, ["12.345", "1234.5", "1,200.50", "12 500", "N/A", "NaN", "1.2e3", " 7 ", None])
    rows = df.select(
        "s", C.conform_decimal("s", 5, 2).alias("n"), C.conform_decimal("s", 5, 2, "coerce").alias("c")
    ).collect()
    got = {r.s: (r.n, r.c) for r in rows}
    assert got["12.345"] == (Decimal("12.35"), Decimal("12.35"))
    assert got["1234.5"] == (None, Decimal("999.99"))
    assert got["1,200.50"] == (None, Decimal("1.00"))
    assert got["12 500"] == (None, Decimal("12.00"))
    assert got["N/A"] == (None, Decimal("0.00"))
    assert got["NaN"] == (None, Decimal("0.00"))
    assert got["1.2e3"] == (None, Decimal("999.99"))
    assert got[" 7 "] == (Decimal("7.00"), Decimal("7.00"))
    assert got[None] == (None, None)


def test_int_rounds_half_up(spark):
    got = dict(_one_col(spark, ["12.5", "12.4", "-2.5", "3e9"]).select("s", C.conform_int("s")).collect())
    assert got == {"12.5": 13, "12.4": 12, "-2.5": -3, "3e9": None}


def test_text_cut_and_empty(spark):
    df = _one_col(spark, ["", " a ", "x" * 30, None])
    got = [r[0] for r in df.select(C.conform_text("s", 20)).collect()]
    assert got == [None, " a ", "x" * 20, None]


def test_timestamp_text(spark):
    got = dict(_one_col(spark, ["2025-06-22 14:30:11", "45450.5", "2025-13-01 00:00:00"]).select(
        "s", C.parse_timestamp_text("s")).collect())
    assert got == {"2025-06-22 14:30:11": dt.datetime(2025, 6, 22, 14, 30, 11),
                   "45450.5": None, "2025-13-01 00:00:00": None}
    assert F is not None
