"""The per-loan daily ledger that every arrears measure is computed from.

Rules shared by the arrears reports:

- An instalment counts when its ``loan_id`` and due date are set and its amount is
  above 0. Reports "as of" a date count only instalments due on or before it.
- A payment counts when its date and amount are set and it is dated on or before
  ``as_of``. Amounts count as given; reversals (negative amounts) included.
- A loan's arrears at the end of day d are max(0, amounts due through d minus amounts
  paid through d).
- Payments settle the oldest instalment first (due date, then ``schedule_id``).

Scale. Raw instalments and payments are first summed per loan and day. That
aggregation combines map-side, so a loan holding a large share of all payments (a
fleet facility with daily remittances) shrinks to at most one row per calendar day
before any shuffle. Every later window partitioned by loan therefore holds at most
one row per calendar day in the data's date span, whatever the loan's row count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

DEFAULT_AS_OF = "2025-05-31"

DUE = "decimal(25,2)"
PAID = "decimal(25,4)"
BALANCE = "decimal(25,4)"

# A task sorts about so many rows, however large the tables are.
TASK_ROWS = 500_000


def as_date(value) -> Column:
    """A date literal from a ``datetime.date`` or ISO text."""
    if isinstance(value, dt.date):
        value = value.isoformat()
    return F.lit(str(value)).cast("date")


def valid_instalments(schedule: DataFrame) -> DataFrame:
    """Instalments that can fall due: loan and due date set, amount above 0."""
    return schedule.where(
        F.col("loan_id").isNotNull()
        & F.col("expected_payment_date").isNotNull()
        & (F.col("expected_payment_amount") > 0)
    )


def kept_instalments(schedule: DataFrame, as_of) -> DataFrame:
    return valid_instalments(schedule).where(F.col("expected_payment_date") <= as_date(as_of))


def kept_payments(payments: DataFrame, as_of=None) -> DataFrame:
    """Dated payments with an amount, on or before ``as_of`` when given."""
    kept = payments.where(F.col("date_paid").isNotNull() & F.col("amount_paid").isNotNull())
    if as_of is not None:
        kept = kept.where(F.col("date_paid") <= as_date(as_of))
    return kept


def tasks_for(spark: SparkSession, n_rows: int) -> int:
    """Over how many tasks to deal rows that are sorted by loan: as many as run at once, and more when each would sort over ``TASK_ROWS``."""
    return max(spark.sparkContext.defaultParallelism, -(-n_rows // TASK_ROWS))


def due_days(schedule: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per loan and due day through ``as_of``: the running total of instalments due. Instalments are shuffled once."""
    by_day = Window.partitionBy("loan_id").orderBy("day")
    upto = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    dues = kept_instalments(schedule, as_of).select(
        "loan_id", F.col("expected_payment_date").alias("day"), F.col("expected_payment_amount").cast(DUE).alias("due"))
    # The last instalment of a day has the day's running total.
    return dues.select(
        "loan_id", "day", F.sum("due").over(upto).cast("decimal(35,2)").alias("cum_due"), F.lead("day").over(by_day).alias("next_day")
    ).where("next_day is null or next_day > day").drop("next_day")


def paid_totals(payments: DataFrame, as_of) -> DataFrame:
    """Per loan: what its kept payments through ``as_of`` add up to."""
    return kept_payments(payments, as_of).groupBy("loan_id").agg(F.sum(F.col("amount_paid").cast(PAID)).alias("paid_total"))


def arrears_of(days: DataFrame, as_of) -> DataFrame:
    """Arrears and days past due at ``as_of`` per loan, from its due days, each with the loan's ``paid_total``.

    A loan not in arrears has 0 and NULL.
    """
    paid = F.coalesce("paid_total", F.lit(0).cast(PAID))
    loans = days.groupBy("loan_id").agg(
        F.coalesce(F.max("cum_due"), F.lit(0)).alias("due_total"),
        F.max(paid).alias("paid_total"),
        F.min(F.when(F.col("cum_due") > paid, F.col("day"))).alias("oldest_open"),
    )
    arrears = F.greatest(F.col("due_total") - F.col("paid_total"), F.lit(0)).cast(BALANCE)
    return loans.select("loan_id", arrears.alias("arrears"), F.datediff(as_date(as_of), F.col("oldest_open")).alias("days_past_due"))


def daily_ledger(schedule: DataFrame, payments: DataFrame, as_of) -> DataFrame:
    """One row per loan and day on which something falls due or is paid.

    Dues of every date are included (rows after ``as_of`` carry only dues, since
    payments stop at ``as_of``); running totals at a day on or before ``as_of``
    therefore equal the totals of an as-of cut. Columns: loan_id, day, due, paid,
    n_paid (payments that day), cum_due, cum_paid, paid_high (the highest cum_paid
    so far), arrears, next_day
    (the next event day of the loan, or the day after ``as_of`` at most).
    """
    dues = valid_instalments(schedule).select(
        "loan_id",
        F.col("expected_payment_date").alias("day"),
        F.col("expected_payment_amount").cast(DUE).alias("due"),
        F.lit(None).cast(PAID).alias("paid"),
        F.lit(0).alias("n_paid"),
    )
    pays = kept_payments(payments, as_of).select(
        "loan_id",
        F.col("date_paid").alias("day"),
        F.lit(None).cast(DUE).alias("due"),
        F.col("amount_paid").cast(PAID).alias("paid"),
        F.lit(1).alias("n_paid"),
    )
    daily = (
        dues.unionByName(pays)
        .groupBy("loan_id", "day")
        .agg(
            F.coalesce(F.sum("due"), F.lit(0)).cast(DUE).alias("due"),
            F.coalesce(F.sum("paid"), F.lit(0)).cast(PAID).alias("paid"),
            F.sum("n_paid").alias("n_paid"),
        )
    )
    upto = (
        Window.partitionBy("loan_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    by_day = Window.partitionBy("loan_id").orderBy("day")
    after_as_of = F.date_add(as_date(as_of), 1)
    return (
        daily.withColumn("cum_due", F.sum("due").over(upto).cast("decimal(35,2)"))
        .withColumn("cum_paid", F.sum("paid").over(upto).cast("decimal(35,4)"))
        .withColumn("paid_high", F.max("cum_paid").over(upto))
        .withColumn(
            "arrears",
            F.greatest(F.col("cum_due") - F.col("cum_paid"), F.lit(0)).cast(BALANCE),
        )
        .withColumn(
            "next_day",
            F.least(F.coalesce(F.lead("day").over(by_day), after_as_of), after_as_of),
        )
    )


def loan_positions(schedule: DataFrame, payments: DataFrame, as_of) -> DataFrame:
    """One row per loan with a valid instalment or a kept payment, at ``as_of``.

    Columns: loan_id, scheduled_total (all valid instalments, any due date), due_total
    (due on or before as_of), paid_total (kept payments through as_of), arrears,
    days_past_due (as_of minus the due date of the oldest open instalment; NULL when
    not in arrears), has_instalment, first_due_date, last_due_date, next_due_date,
    last_payment_date, paid_off_date (first day its payments reach scheduled_total).
    """
    a = as_date(as_of)
    led = daily_ledger(schedule, payments, as_of)
    loan = Window.partitionBy("loan_id")
    led = led.withColumn("paid_total", F.sum("paid").over(loan)).withColumn(
        "scheduled_total", F.sum("due").over(loan)
    )
    is_due_day = F.col("due") > 0
    open_day = is_due_day & (F.col("day") <= a) & (F.col("cum_due") > F.col("paid_total"))
    pos = led.groupBy("loan_id").agg(
        F.max("scheduled_total").cast(DUE).alias("scheduled_total"),
        F.coalesce(F.sum(F.when(F.col("day") <= a, F.col("due"))), F.lit(0)).cast(DUE).alias("due_total"),
        F.max("paid_total").cast(PAID).alias("paid_total"),
        F.min(F.when(open_day, F.col("day"))).alias("oldest_open_due"),
        F.max(is_due_day).alias("has_instalment"),
        F.min(F.when(is_due_day, F.col("day"))).alias("first_due_date"),
        F.max(F.when(is_due_day, F.col("day"))).alias("last_due_date"),
        F.min(F.when(is_due_day & (F.col("day") > a), F.col("day"))).alias("next_due_date"),
        F.max(F.when(F.col("n_paid") > 0, F.col("day"))).alias("last_payment_date"),
        F.min(
            F.when(
                (F.col("scheduled_total") > 0) & (F.col("cum_paid") >= F.col("scheduled_total")),
                F.col("day"),
            )
        ).alias("paid_off_date"),
    )
    arrears = F.greatest(F.col("due_total") - F.col("paid_total"), F.lit(0)).cast(BALANCE)
    return pos.withColumn("arrears", arrears).withColumn(
        "days_past_due",
        F.when(F.col("arrears") > 0, F.datediff(a, F.col("oldest_open_due"))),
    )


def last_payment_dates(payments: DataFrame, as_of) -> DataFrame:
    """Latest kept payment date per loan on or before ``as_of``."""
    return kept_payments(payments, as_of).groupBy("loan_id").agg(
        F.max("date_paid").alias("last_payment_date")
    )
