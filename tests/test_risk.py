"""Arrears risk scores: who is scored, what they may draw on, and how well they rank."""

import datetime as dt
import os
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from parlake import jobs
from parlake.model import Tables
from parlake.plans.arrears import overdue_loans
from parlake.plans.risk import arrears_risk_scores, at_risk, loan_days

AS_OF, LATER = "2025-02-28", "2025-05-29"


def test_payments_dated_later_change_no_score(spark, sf0001):
    """The later payments, made up for the test, would settle every loan."""
    t = Tables(spark, sf0001)
    known = t.loan_payment.where(F.col("date_paid") <= AS_OF)
    settling = t.loan_table.select("loan_id", F.concat(F.lit("X"), "loan_id").alias("payment_id"), F.lit(10**9).cast("decimal(15,4)").alias("amount_paid"),
                                   F.lit("2025-03-01").cast("date").alias("date_paid"), F.lit(None).cast("timestamp").alias("created_at"))
    scores = lambda payments: {r.loan_id: (r.days_past_due, r.score) for r in arrears_risk_scores(t.payment_schedule, payments, AS_OF).collect()}
    without, with_later = scores(known), scores(known.unionByName(settling))
    assert without.keys() == with_later.keys() and len(without) > 20
    assert all(with_later[k] == pytest.approx(v) for k, v in without.items())


def test_scores_rank_loans_by_what_became_of_them(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    t = Tables(spark, folder)
    slipped = {r.loan_id for r in overdue_loans(t.payment_schedule, t.loan_payment, LATER).where("days_past_due > 30").collect()}
    rows = jobs.arrears_risk_scores(spark, folder).collect()
    score, days, bad = (np.array(c) for c in zip(*[(r.score, r.days_past_due, r.loan_id in slipped) for r in rows]))
    ranked = lambda x: (np.sign(x[bad][:, None] - x[~bad]).mean() + 1) / 2
    assert ranked(score) > 0.85 and ranked(score) > ranked(days) + 0.05
    assert 0.7 < score.mean() / bad.mean() < 1.4 and score.min() >= 0 and score.max() <= 1


def test_without_outcomes_to_learn_from(spark):
    """Made-up loans that began last month, one paid off and one without a due instalment."""
    due, day = dt.date(2025, 2, 10), dt.date(2025, 2, 12)
    schedule = spark.createDataFrame([("A", "1", due, Decimal(10)), ("B", "2", due, Decimal(10)), ("C", "3", dt.date(2025, 4, 1), Decimal(10)), (None, "4", due, Decimal(1))],
                                     "loan_id string, schedule_id string, expected_payment_date date, expected_payment_amount decimal(15,2)")
    payments = spark.createDataFrame([("B", "1", Decimal(10), day), ("D", "2", Decimal(10), day), ("A", "3", None, day)],
                                     "loan_id string, payment_id string, amount_paid decimal(15,4), date_paid date")
    assert [tuple(r) for r in arrears_risk_scores(schedule, payments, AS_OF).collect()] == [("A", 18, 0.0)]
    assert arrears_risk_scores(schedule.limit(0), payments.limit(0), AS_OF).count() == 0


def test_standing_at_several_dates(spark):
    """One made-up loan of three instalments, of which the first is paid late and the others never."""
    due = [dt.date(2025, 1, 1), dt.date(2025, 2, 1), dt.date(2025, 3, 1)]
    schedule = spark.createDataFrame([("A", str(i), d, Decimal(10)) for i, d in enumerate(due)],
                                     "loan_id string, schedule_id string, expected_payment_date date, expected_payment_amount decimal(15,2)")
    payments = spark.createDataFrame([("A", "1", Decimal(10), dt.date(2025, 1, 21))], "loan_id string, payment_id string, amount_paid decimal(15,4), date_paid date")
    dates = [dt.date(2024, 12, 31), dt.date(2025, 1, 11), dt.date(2025, 2, 11), dt.date(2025, 4, 11)]
    rows = at_risk(loan_days(schedule, payments, "2025-12-31"), dates, known=True).collect()
    # Nothing is due at the first date, and the loan is over 30 days late at the last.
    assert [tuple(r) for r in rows] == [
        ("A", 1.0, 10, 10, 999, 999, 1, 0, 0, 1, 2, 10, 1), ("A", 1.0, 10, 10, 21, 999, 1, 1, 0.5, 1, 1, 41, pytest.approx(2 / 3))]
