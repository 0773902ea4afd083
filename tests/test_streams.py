"""Streams that stop and start again end with what a batch job over all payments gives."""

import os

import pytest
from pyspark.sql import functions as F

from parlake.model import Tables
from parlake.plans import ledger
from parlake.plans.arrears import overdue_loans
from parlake.streaming import collections


@pytest.fixture
def arrivals(spark, sf0001, tmp_path):
    """A folder that payments reach in three parts, and a function that lets the next part arrive."""
    folder = str(tmp_path / "arriving")
    payments = Tables(spark, sf0001).loan_payment
    parts = iter(payments.randomSplit([1.0, 1.0, 1.0], seed=1))
    arrive = lambda: next(parts).repartition(2).write.mode("append").parquet(folder)
    return folder, arrive


def test_arrears_by_loan_after_restarts(spark, sf0001, tmp_path, arrivals):
    folder, arrive = arrivals
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    t = Tables(spark, sf0001)
    due = collections.due_days(t.payment_schedule).checkpoint()
    for _ in range(3):
        arrive()
        collections.arrears_by_loan(collections.payment_stream(spark, folder), due, out, checkpoint).awaitTermination()
        so_far = overdue_loans(t.payment_schedule, spark.read.parquet(folder))
        assert sorted(map(tuple, collections.latest_arrears(spark, out).collect())) == sorted(map(tuple, so_far.collect()))
    written = spark.read.parquet(out).groupBy("trigger").count()
    assert written.where(F.col("trigger") >= 0).count() == 6 and len(os.listdir(out)) == 7


def test_arrears_by_loan_after_a_failed_trigger(spark, sf0001, tmp_path, arrivals, monkeypatch):
    """The second trigger writes its loans and then fails, before the stream can note that it is done."""
    folder, arrive = arrivals
    arrive()
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    t = Tables(spark, sf0001)
    due = collections.due_days(t.payment_schedule).checkpoint()
    start = lambda: collections.arrears_by_loan(collections.payment_stream(spark, folder), due, out, checkpoint)
    real = os.path.join

    def fail(*parts):
        path = real(*parts)
        if path.endswith("trigger=1"):
            collections._arrears(due, None, "2025-05-31").limit(3).write.parquet(path)
            raise RuntimeError("stopped for the test")
        return path

    monkeypatch.setattr(collections.os.path, "join", fail)
    with pytest.raises(Exception, match="stopped for the test"):
        start().awaitTermination()
    monkeypatch.setattr(collections.os.path, "join", real)
    start().awaitTermination()
    want = overdue_loans(t.payment_schedule, spark.read.parquet(folder))
    assert sorted(map(tuple, collections.latest_arrears(spark, out).collect())) == sorted(map(tuple, want.collect()))


def test_stored_due_days_stay_in_place_when_joined(spark, sf0001, tmp_path):
    """Only the payment totals move when a trigger joins them to the due days."""
    t = Tables(spark, sf0001)
    due = collections.stored_due_days(t.payment_schedule, str(tmp_path / "due"))
    paid = ledger.paid_totals(t.loan_payment, "2025-05-31").checkpoint()
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = collections._arrears(due, paid, "2025-05-31")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plan.count("Exchange") == 1


def test_late_payments_after_a_restart(spark, tmp_path, arrivals):
    folder, arrive = arrivals
    out, checkpoint = str(tmp_path / "late"), str(tmp_path / "checkpoint")
    for _ in range(3):
        arrive()
        collections.late_payments(collections.payment_stream(spark, folder), out, checkpoint, 30).awaitTermination()
    lag = F.datediff(F.to_date("created_at"), "date_paid")
    want = spark.read.parquet(folder).where(lag > 30).select("payment_id", "loan_id", "date_paid", "created_at", lag)
    got = sorted(map(tuple, spark.read.parquet(out).collect()))
    assert got and got == sorted(map(tuple, want.collect()))
