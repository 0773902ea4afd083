"""Which instalments each payment settled, oldest first, and how late each part was.

Line up a loan's instalments (due date, then ``schedule_id``) and its running scheduled
total gives each a span of money. Line up its payments (date, then ``payment_id``) and
each moves the running paid total from one point to another, backwards for a reversal.
What a payment settles of an instalment is the part of its move inside that span.

Scale. A loan may hold a large share of all payments, so no step sorts the payments of
one loan together. Daily totals place each day on the loan's scale, and with it the spans
that the day's payments can touch, usually one or two. Those travel with the day as one row
to the payments, which are shuffled once, ordered within their day, and meet no other span.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parlake.plans.ledger import BALANCE, DEFAULT_AS_OF, kept_payments, valid_instalments

TOTAL = "decimal(35,4)"


def _running(*keys: str, order: list[str]):
    return Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _overlap(low, high, from_, to) -> Column:
    return F.greatest(F.least(high, to) - F.greatest(low, from_), F.lit(0).cast(TOTAL))


def instalment_spans(schedule: DataFrame) -> DataFrame:
    """One row per loan: its valid instalments with the span (low, high) each covers, and where the last one ends."""
    upto = _running("loan_id", order=["expected_payment_date", "schedule_id", "expected_payment_amount"])
    amount = F.col("expected_payment_amount").cast(TOTAL)
    high = F.sum(amount).over(upto).cast(TOTAL)
    spans = valid_instalments(schedule).select(
        "loan_id", F.struct("schedule_id", "expected_payment_date", (high - amount).cast(TOTAL).alias("low"), high.alias("high")).alias("span"))
    return spans.groupBy("loan_id").agg(F.max("span.high").alias("scheduled"), F.collect_list("span").alias("spans"))


def paid_days(payments: DataFrame, spans: DataFrame) -> DataFrame:
    """Each loan's days with payments: the paid total before the day, and the spans that it can touch.

    Whatever the order within a day, the paid total stays between what its reversals alone and its other payments alone lead to.
    """
    up, down = (F.sum(f(F.col("amount"), F.lit(0))).cast(TOTAL) for f in (F.greatest, F.least))
    days = payments.groupBy("loan_id", "date_paid").agg(up.alias("up"), down.alias("down"))
    change = F.col("up") + F.col("down")
    opening = (F.sum(change).over(_running("loan_id", order=["date_paid"])) - change).cast(TOTAL)
    reach = days.withColumn("opening", opening).select(
        "loan_id", "date_paid", "opening", (F.col("opening") + F.col("down")).cast(TOTAL).alias("low"), (F.col("opening") + F.col("up")).cast(TOTAL).alias("high"))
    return reach.join(spans, "loan_id", "left").select(
        "loan_id", "date_paid", "opening", "scheduled",
        F.filter("spans", lambda s: (s["high"] > F.col("low")) & (s["low"] < F.col("high"))).alias("spans"))


def payment_allocation(schedule: DataFrame, payments: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per payment and instalment it settles, or reopens when it is a reversal.

    ``allocated`` is negative for a reversal; ``days_late`` is negative for early money. What a
    payment moves below zero or beyond the whole schedule makes one row without an instalment.
    """
    kept = kept_payments(payments, as_of).where("amount_paid <> 0").select(
        "loan_id", "date_paid", "payment_id", F.col("amount_paid").alias("amount"))
    in_day = _running("loan_id", "date_paid", order=["payment_id", "amount"])
    after = (F.col("opening") + F.col("moved")).cast(TOTAL)
    before = (after - F.col("amount")).cast(TOTAL)
    moves = kept.withColumn("moved", F.sum("amount").over(in_day)).join(
        paid_days(kept, instalment_spans(schedule)), ["loan_id", "date_paid"]
    ).select("*", F.least(before, after).alias("low"), F.greatest(before, after).alias("high"))
    inside = F.when(F.col("scheduled").isNull(), F.lit(0)).otherwise(
        _overlap(F.col("low"), F.col("high"), F.lit(0).cast(TOTAL), F.col("scheduled")))
    # A span without a due date stands for the part outside all spans.
    beyond = F.array(F.struct(
        F.lit(None).cast("string").alias("schedule_id"), F.lit(None).cast("date").alias("expected_payment_date"),
        F.lit(0).cast(TOTAL).alias("low"), F.lit(0).cast(TOTAL).alias("high")))
    parts = moves.select(
        "loan_id", "payment_id", "date_paid", "amount", "low", "high", (F.col("high") - F.col("low") - inside).alias("outside"),
        F.explode(F.when(F.col("spans").isNull(), beyond).otherwise(F.concat(beyond, "spans"))).alias("span"))
    settled = F.when(F.col("span.expected_payment_date").isNull(), F.col("outside")).otherwise(
        _overlap(F.col("low"), F.col("high"), F.col("span.low"), F.col("span.high")))
    return parts.where(settled > 0).select(
        "loan_id", "payment_id", "span.schedule_id", "date_paid", "span.expected_payment_date",
        (settled * F.signum("amount").cast("int")).cast(BALANCE).alias("allocated"),
        F.datediff("date_paid", "span.expected_payment_date").alias("days_late"))


# The same parts by comparing every payment with every instalment of its loan.
PAYMENT_ALLOCATION_SQL = """
WITH spans AS (
    SELECT loan_id, schedule_id, expected_payment_date, CAST(expected_payment_amount AS DECIMAL(30,4)) AS amount,
           CAST(SUM(expected_payment_amount) OVER (PARTITION BY loan_id ORDER BY expected_payment_date,
               schedule_id NULLS FIRST, expected_payment_amount ROWS UNBOUNDED PRECEDING) AS DECIMAL(30,4)) AS high
    FROM payment_schedule
    WHERE loan_id IS NOT NULL AND expected_payment_date IS NOT NULL AND expected_payment_amount > 0
),
moves AS MATERIALIZED (
    SELECT loan_id, payment_id, date_paid, CAST(amount_paid AS DECIMAL(30,4)) AS amount, row_number() OVER () AS r,
           CAST(SUM(amount_paid) OVER (PARTITION BY loan_id ORDER BY date_paid, payment_id NULLS FIRST,
               amount_paid ROWS UNBOUNDED PRECEDING) AS DECIMAL(30,4)) AS after
    FROM loan_payment
    WHERE date_paid <= DATE '2025-05-31' AND amount_paid IS NOT NULL
),
parts AS (
    SELECT m.*, s.schedule_id, s.expected_payment_date,
           CASE WHEN m.amount > 0 THEN 1 ELSE -1 END * (least(greatest(m.after, m.after - m.amount), s.high)
                             - greatest(least(m.after, m.after - m.amount), s.high - s.amount)) AS allocated
    FROM moves m JOIN spans s ON m.loan_id = s.loan_id
     AND greatest(m.after, m.after - m.amount) > s.high - s.amount AND least(m.after, m.after - m.amount) < s.high
    WHERE m.amount <> 0
),
inside AS (SELECT r, SUM(allocated) AS allocated FROM parts GROUP BY r)
SELECT loan_id, payment_id, schedule_id, date_paid, expected_payment_date, CAST(allocated AS DECIMAL(25,4)) AS allocated,
       CAST(date_diff('day', expected_payment_date, date_paid) AS INTEGER) AS days_late
FROM parts
UNION ALL
SELECT loan_id, payment_id, NULL, date_paid, NULL, CAST(amount - COALESCE(i.allocated, 0) AS DECIMAL(25,4)), NULL
FROM moves m LEFT JOIN inside i ON m.r = i.r WHERE amount <> COALESCE(i.allocated, 0)
"""
