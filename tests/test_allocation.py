"""Payment allocation against a loop that moves money by the cent. All rows are made up for the tests."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from parlake.model import Tables
from parlake.plans.allocation import payment_allocation

DAY = dt.date(2025, 1, 1)
SCHEDULE = "loan_id string, schedule_id string, expected_payment_date date, expected_payment_amount decimal(15,2)"
PAYMENTS = "loan_id string, payment_id string, date_paid date, amount_paid decimal(15,4)"


def allocate(spark, schedule, payments):
    """Rows (loan, id, day, cents) in, {(payment, instalment): cents} out."""
    when = lambda n: None if n is None else DAY + dt.timedelta(days=n)
    money = lambda c: None if c is None else Decimal(c) / 100
    rows = payment_allocation(
        spark.createDataFrame([(loan, i, when(d), money(c)) for loan, i, d, c in schedule], SCHEDULE),
        spark.createDataFrame([(loan, i, when(d), money(c)) for loan, i, d, c in payments], PAYMENTS)).collect()
    assert all(r.days_late == (r.date_paid - r.expected_payment_date).days for r in rows if r.schedule_id)
    assert len({(r.payment_id, r.schedule_id) for r in rows}) == len(rows)
    return {(r.payment_id, r.schedule_id): int(r.allocated * 100) for r in rows}


def by_cents(schedule, payments):
    """Each cent of a loan belongs to one instalment; payments walk over the cents in order."""
    out = {}
    for loan in {p[0] for p in payments}:
        owner = [i for _, i, _, c in sorted((s for s in schedule if s[0] == loan), key=lambda s: (s[2], s[1])) for _ in range(c)]
        at = 0
        for _, pay, _, cents in sorted((p for p in payments if p[0] == loan), key=lambda p: (p[2], p[1])):
            step = 1 if cents > 0 else -1
            for _ in range(abs(cents)):
                cent = at if step > 0 else at - 1
                key = (pay, owner[cent] if 0 <= cent < len(owner) else None)
                out[key] = out.get(key, 0) + step
                at += step
    return out


def test_one_payment_over_two_instalments(spark):
    got = allocate(spark, [("L", "S1", 0, 100), ("L", "S2", 30, 100)], [("L", "P1", 2, 150)])
    assert got == {("P1", "S1"): 100, ("P1", "S2"): 50}


def test_rows_that_do_not_count(spark):
    schedule = [("L", "S1", None, 100), ("L", "S2", 3, None), ("L", "S3", 4, 0), (None, "S4", 1, 50), ("L", "S5", 5, 10)]
    payments = [("L", "P1", None, 5), ("L", "P2", 1, None), ("L", "P3", 2, 0), ("L", "P4", 3, 12), ("M", "P5", 3, 7)]
    assert allocate(spark, schedule, payments) == {("P4", "S5"): 10, ("P4", None): 2, ("P5", None): 7}
    assert allocate(spark, [], []) == {}


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from("LM"), st.integers(0, 5), st.integers(1, 30)), min_size=1, max_size=25),
       st.lists(st.tuples(st.sampled_from("LMN"), st.integers(0, 4), st.integers(-40, 60).filter(bool)), min_size=1, max_size=40))
def test_equals_walking_over_cents(spark, schedule, payments):
    schedule = [(loan, f"S{i:02}", day, cents) for i, (loan, day, cents) in enumerate(schedule)]
    payments = [(loan, f"P{i:02}", day, cents) for i, (loan, day, cents) in enumerate(payments)]
    assert allocate(spark, schedule, payments) == by_cents(schedule, payments)


def test_payments_are_shuffled_once(spark, sf0001):
    """Apart from the payments themselves, only their days, the spans and what each day can touch travel."""
    t = Tables(spark, sf0001)
    plan = payment_allocation(t.payment_schedule, t.loan_payment)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") <= 5 and "Scan ExistingRDD" not in plan
