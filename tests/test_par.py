import os
from collections import Counter
from decimal import Decimal

import pytest

from parlake.model import Tables
from parlake.plans import par
from tests.golden import golden_tables


def test_par_report_golden(spark):
    _, loans, schedule, payments = golden_tables(spark)
    out = par.par_report(loans, schedule, payments)
    assert [f.simpleString() for f in out.schema.fields] == [
        "loan_id:string", "par_days:int", "total_amount_at_risk:decimal(25,2)"
    ]
    rows = [tuple(r) for r in out.collect()]
    assert rows == [
        ("L1", 2, Decimal("20000.00")),
        ("L1", 5, Decimal("20000.00")),
        ("L1", 30, Decimal("20000.00")),
        ("L2", 28, Decimal("1000.00")),
        ("L5", None, Decimal("4000.00")),
        ("L5", 3, Decimal("4000.00")),
        ("L5", 3, Decimal("4000.00")),
        ("L7", 1, None),
    ]


def test_loan_details_golden(spark):
    _, loans, schedule, payments = golden_tables(spark)
    rows = par.loan_details(loans, schedule, payments).collect()
    assert len(rows) == 10
    l3 = [r for r in rows if r.loan_id == "L3"]
    assert len(l3) == 2 and all(r.payment_id is None and r.par_days is None for r in l3)


def test_par_report_has_no_cartesian_or_python(spark):
    _, loans, schedule, payments = golden_tables(spark)
    plan = par.par_report(loans, schedule, payments)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BatchEvalPython" not in plan


def plain_pairs(t):
    """Every instalment with each later or undated payment of its loan, by a plain loop."""
    paid = {}
    for p in t.loan_payment.collect():
        paid.setdefault(p.loan_id, []).append(p)
    loans = {r.loan_id: r for r in t.loan_table.collect()}
    for s in t.payment_schedule.collect():
        if s.loan_id not in loans:
            continue
        for p in paid.get(s.loan_id, [None]):
            due, day = s.expected_payment_date, p and p.date_paid
            if day is None or due is not None and day > due:
                yield (s.loan_id, loans[s.loan_id].loan_amount, s.schedule_id, due, s.expected_payment_amount,
                       p and p.payment_id, day, p and p.amount_paid, (day - due).days if day and due else None)


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_pairs_and_report_equal_a_plain_loop(spark, data_dir, folder):
    t = Tables(spark, os.path.join(data_dir, folder))
    pairs = list(plain_pairs(t))
    got = [tuple(r) for r in par.loan_details(t.loan_table, t.payment_schedule, t.loan_payment).collect()]
    assert Counter(got) == Counter(pairs)
    total = {}
    for loan_id, *_, amount, _, _, _, days in pairs:
        if days is not None and days > 0:
            known = total.setdefault(loan_id, [])
            if amount is not None:
                known.append(amount)
    want = Counter((p[0], p[-1], sum(total[p[0]]) if total[p[0]] else None) for p in pairs if p[0] in total)
    rows = [tuple(r) for r in par.par_report(t.loan_table, t.payment_schedule, t.loan_payment).collect()]
    assert Counter(rows) == want
    keys = [(r[0], -1 if r[1] is None else r[1]) for r in rows]
    assert keys == sorted(keys)


def test_a_loan_with_many_payments_is_dealt_over_parts(spark):
    """Parts and rows of two give the same pairs, and the same report in the same order, as whole loans."""
    _, loans, schedule, payments = golden_tables(spark)
    rows = lambda df: [tuple(r) for r in df.collect()]
    whole = par.loan_details(loans, schedule, payments)
    assert Counter(rows(par.loan_details(loans, schedule, payments, part_payments=1))) == Counter(rows(whole))
    assert rows(par.par_report(loans, schedule, payments, loan_pairs=0, row_pairs=1)) == rows(par.par_report(loans, schedule, payments))


def test_report_sorts_loans_not_pairs(spark):
    """A loan with 40 x 40 pairs reaches the sort as one row (all rows are made up for the test)."""
    loans = spark.createDataFrame([("L", 1)], "loan_id string, loan_amount int")
    schedule = spark.range(40).selectExpr("'L' loan_id", "string(id) schedule_id", "date'2024-01-01' expected_payment_date", "decimal(1) expected_payment_amount")
    payments = spark.range(40).selectExpr("'L' loan_id", "string(id) payment_id", "date'2024-01-02' date_paid", "decimal(1) amount_paid")
    report = par.par_report(loans, schedule, payments)
    assert [tuple(r) for r in report.collect()] == [("L", 1, Decimal(1600))] * 1600
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate explode(days") < plan.index("Sort [") and "Join Inner" not in plan
