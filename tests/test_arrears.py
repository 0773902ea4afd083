import datetime as dt
import re
from decimal import Decimal

from pyspark.sql import functions as F

from parlake.plans import arrears, ledger, reports
from tests.golden import golden_tables

AS_OF = "2022-03-15"


def d(m, day):
    return dt.date(2022, m, day)


def test_par_days_fifo_golden(spark):
    _, _, schedule, payments = golden_tables(spark)
    rows = {r.schedule_id: (r.settled_date, r.par_days)
            for r in arrears.par_days_fifo(schedule, payments, AS_OF).collect()}
    assert rows == {
        "sch11": (d(2, 15), 5), "sch12": (d(3, 12), 2),
        "sch21": (d(2, 10), 0), "sch22": (d(3, 10), 0),
        "sch31": (None, 33), "sch32": (None, 5),
        "sch41": (None, 33), "sch51": (d(2, 13), 3),
    }


def test_par_days_fifo_deals_loans_by_row_count(spark, monkeypatch):
    """More rows make more tasks, not larger ones."""
    schedule = spark.range(400).select(
        F.concat(F.lit("L"), F.col("id") % 100).alias("loan_id"), F.concat(F.lit("S"), "id").alias("schedule_id"),
        F.lit("2022-02-10").cast("date").alias("expected_payment_date"), F.lit(10).cast("decimal(18,2)").alias("expected_payment_amount"))
    payments = spark.range(100).select(
        F.concat(F.lit("L"), "id").alias("loan_id"), F.lit("2022-02-12").cast("date").alias("date_paid"), F.lit(20).cast("decimal(18,4)").alias("amount_paid"))
    monkeypatch.setattr(ledger, "TASK_ROWS", 25)
    days = arrears.par_days_fifo(schedule, payments, AS_OF).withColumn("task", F.spark_partition_id()).collect()
    assert sorted(r.par_days for r in days) == [2] * 200 + [33] * 200
    assert len({r.task for r in days}) > 10


def test_amount_at_risk_daily_golden(spark):
    _, _, schedule, payments = golden_tables(spark)
    rows = arrears.amount_at_risk_daily(schedule, payments, AS_OF).collect()
    spans = {}
    for r in rows:
        spans.setdefault((r.loan_id, r.amount_at_risk), []).append(r.day)
    summary = sorted((k[0], min(v), max(v), len(v), int(k[1])) for k, v in spans.items())
    assert summary == [
        ("L1", d(2, 10), d(2, 14), 5, 5000), ("L1", d(3, 10), d(3, 11), 2, 10000),
        ("L3", d(2, 10), d(3, 9), 28, 5000), ("L3", d(3, 10), d(3, 15), 6, 15000),
        ("L4", d(2, 10), d(3, 15), 34, 2000), ("L5", d(2, 10), d(2, 12), 3, 2000),
    ]


def test_overdue_loans_golden(spark):
    _, _, schedule, payments = golden_tables(spark)
    rows = sorted(tuple(r) for r in arrears.overdue_loans(schedule, payments, AS_OF).collect())
    assert rows == [("L3", Decimal("15000.0000"), 33), ("L4", Decimal("2000.0000"), 33)]


def test_overdue_loans_shuffles_by_loan_only(spark):
    """Payments move as one total per loan, and instalments once, not once by day and again by loan."""
    _, _, schedule, payments = golden_tables(spark)
    plan = arrears.overdue_loans(schedule, payments, AS_OF)._jdf.queryExecution().executedPlan().toString()
    keys = {re.sub(r"#\d+", "", k) for k in re.findall(r"hashpartitioning\((.*?), \d+\)", plan)}
    assert keys == {"loan_id"}


def test_overdue_loans_with_shared_due_days_and_reversals(spark):
    day = lambda c: F.col(c).cast("date").alias(c)
    schedule = spark.createDataFrame(
        [("A", "1", "2022-02-10", 10), ("A", "2", "2022-02-10", 20), ("A", "3", "2022-03-10", 30), ("B", "4", "2022-02-10", 5)],
        "loan_id string, schedule_id string, expected_payment_date string, expected_payment_amount int",
    ).withColumn("expected_payment_date", day("expected_payment_date"))
    payments = spark.createDataFrame(
        [("A", "2022-02-11", 15), ("B", "2022-02-11", 5), ("C", "2022-02-11", 3), ("C", "2022-02-12", -7)],
        "loan_id string, date_paid string, amount_paid int").withColumn("date_paid", day("date_paid"))
    rows = sorted(tuple(r) for r in arrears.overdue_loans(schedule, payments, AS_OF).collect())
    assert rows == [("A", Decimal("45.0000"), 33), ("C", Decimal("4.0000"), None)]


def test_top_paying_borrowers_golden(spark):
    _, loans, _, payments = golden_tables(spark)
    rows = [(r.rank, r.borrower_id, int(r.total_paid))
            for r in reports.top_paying_borrowers(loans, payments, 10).collect()]
    assert rows == [(1, "B1", 17000), (2, "B3", 3300), (3, "B2", 1000)]
