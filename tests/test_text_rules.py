"""Delivered text at the edges of the rules. All values are made up for the tests."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from parlake.functions.conform import conform_decimal, conform_int, parse_mixed_date
from parlake.operators.bind import conform_rows
from parlake.sources.landed import csv_records


def value(spark, text, rule):
    return spark.createDataFrame([(text,)], "c string").select(rule("c")).first()[0]


def test_numbers_round_once(spark):
    assert value(spark, "12.34499999999999", lambda c: conform_decimal(c, 15, 2)) == Decimal("12.34")
    assert value(spark, "12.345", lambda c: conform_decimal(c, 15, 2)) == Decimal("12.35")
    assert value(spark, "12.49999999999", conform_int) == 12
    assert value(spark, "12.5", conform_int) == 13


def test_white_space_around_values_is_ignored(spark):
    assert value(spark, "\t7.5 \r", lambda c: conform_decimal(c, 15, 2)) == Decimal("7.50")
    assert value(spark, "\t2025-06-05\t", parse_mixed_date) == dt.date(2025, 6, 5)


def test_impossible_times_give_null(spark):
    assert value(spark, "2025-06-05 99:99:99", parse_mixed_date) is None
    assert value(spark, "2025-06-05 23:59:59", parse_mixed_date) == dt.date(2025, 6, 5)


def test_records_end_at_lf_and_crlf_only():
    assert csv_records(b"a\rb,c\r\nd,e\n") == [["a\rb", "c"], ["d", "e"]]


def test_long_fields_are_read():
    assert csv_records(b"a," + b"x" * 200_000) == [["a", "x" * 200_000]]


def test_load_time_does_not_depend_on_the_machines_zone(spark, monkeypatch):
    import time
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        row = spark.createDataFrame([("s", 1, 2, "L", "P", "1", "2025-06-05")],
                                    "source_path string, load_seq int, position long, loan_id string, payment_id string, amount_text string, date_text string")
        made = conform_rows(row, "loan_payment", dt.datetime(2025, 7, 1))
        assert made.select(F.date_format("created_at", "yyyy-MM-dd HH:mm")).first()[0] == "2025-07-01 00:00"
    finally:
        monkeypatch.undo()
        time.tzset()
