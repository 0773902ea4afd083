"""Portfolio-at-risk measures under first-in first-out settlement.

Every function takes the warehouse DataFrames and an ``as_of`` date and returns a
DataFrame; nothing is collected. The per-loan figures come from
:func:`parlake.plans.ledger.loan_positions`; the per-instalment figures settle each
instalment against the loan's running payment total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parlake.plans.ledger import (
    BALANCE,
    DEFAULT_AS_OF,
    DUE,
    PAID,
    arrears_of,
    as_date,
    daily_ledger,
    due_days,
    kept_instalments,
    kept_payments,
    loan_positions,
    paid_totals,
    tasks_for,
)

BUCKETS = ["current", "1-30", "31-60", "61-90", "over_90"]


def bucket_of(days_past_due_col: str = "days_past_due", arrears_col: str = "arrears"):
    """Delinquency bucket by days past due; loans not in arrears are current."""
    dpd = F.col(days_past_due_col)
    return (
        F.when(F.coalesce(F.col(arrears_col), F.lit(0)) <= 0, F.lit("current"))
        .when(dpd <= 30, F.lit("1-30"))
        .when(dpd <= 60, F.lit("31-60"))
        .when(dpd <= 90, F.lit("61-90"))
        .otherwise(F.lit("over_90"))
    )


def bucket_frame(spark) -> DataFrame:
    return spark.createDataFrame([(b, i) for i, b in enumerate(BUCKETS)], "bucket string, bucket_order int")


def par_days_fifo(schedule: DataFrame, payments: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Days each instalment stayed unpaid in full, oldest instalment settled first.

    An instalment is settled on the first day the loan's payments to date reach the
    running total of its instalments (due date, then schedule_id). Reversals can lower
    that running total, so the search runs over its running maximum, which reaches a
    threshold first on the same day. The search is a merge: instalment thresholds and
    payment days sorted together by value within the loan, one pass, no pairs. Loans are
    dealt over tasks by the tables' row counts, so a task's sorts do not grow with the tables.
    """
    a = as_date(as_of)
    n_tasks = tasks_for(schedule.sparkSession, schedule.count() + payments.count())
    dealt = kept_instalments(schedule, as_of).select(
        "loan_id", "schedule_id", "expected_payment_date", "expected_payment_amount").repartition(n_tasks, "loan_id")
    inst = dealt.select(
        "loan_id",
        "schedule_id",
        "expected_payment_date",
        F.sum(F.col("expected_payment_amount").cast(DUE))
        .over(
            Window.partitionBy("loan_id")
            .orderBy("expected_payment_date", "schedule_id")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        .cast("decimal(35,4)")
        .alias("value"),
    )
    days = _payment_highs(payments, as_of, n_tasks)
    events = inst.select(
        "loan_id", "schedule_id", "expected_payment_date", "value",
        F.lit(1).alias("kind"), F.lit(None).cast("date").alias("day"),
    ).unionByName(
        days.select(
            "loan_id", F.lit(None).cast("string").alias("schedule_id"),
            F.lit(None).cast("date").alias("expected_payment_date"), "value",
            F.lit(0).alias("kind"), "day",
        )
    )
    merged = (
        Window.partitionBy("loan_id")
        .orderBy(F.col("value").desc(), F.col("kind").asc(), F.col("day").desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    settled = events.withColumn(
        "settled_date", F.last(F.when(F.col("kind") == 0, F.col("day")), ignorenulls=True).over(merged)
    ).where(F.col("kind") == 1)
    return settled.select(
        "loan_id",
        "schedule_id",
        "expected_payment_date",
        "settled_date",
        F.greatest(
            F.datediff(F.coalesce(F.col("settled_date"), a), F.col("expected_payment_date")),
            F.lit(0),
        ).alias("par_days"),
    )


def _payment_highs(payments: DataFrame, as_of, n_tasks: int) -> DataFrame:
    """Per loan and payment day: the highest running payment total reached so far."""
    upto = (
        Window.partitionBy("loan_id").orderBy("day")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    daily = (
        kept_payments(payments, as_of)
        .groupBy("loan_id", F.col("date_paid").alias("day"))
        .agg(F.sum(F.col("amount_paid").cast(PAID)).alias("paid"))
        .repartition(n_tasks, "loan_id")
        .withColumn("cum_paid", F.sum("paid").over(upto))
    )
    return daily.select("loan_id", "day", F.max("cum_paid").over(upto).cast("decimal(35,4)").alias("value"))


def overdue_loans(schedule: DataFrame, payments: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Loans in arrears at ``as_of``: arrears and age of the oldest open instalment."""
    # In full: a loan without instalments is in arrears when its reversals exceed its payments.
    days = due_days(schedule, as_of).join(paid_totals(payments, as_of), "loan_id", "full")
    return arrears_of(days, as_of).where(F.col("arrears") > 0)


def _arrears_spans(schedule: DataFrame, payments: DataFrame, as_of) -> DataFrame:
    """Spans of days over which a loan's arrears stay the same and above 0."""
    a = as_date(as_of)
    return (
        daily_ledger(kept_instalments(schedule, as_of), payments, as_of)
        .where((F.col("day") <= a) & (F.col("arrears") > 0))
        .select("loan_id", F.col("day").alias("start"),
                F.date_sub(F.col("next_day"), 1).alias("end"), "arrears")
    )


def amount_at_risk_daily(schedule: DataFrame, payments: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per loan and day in arrears through ``as_of``, with the arrears that day."""
    return _arrears_spans(schedule, payments, as_of).select(
        "loan_id",
        F.explode(F.sequence("start", "end")).alias("day"),
        F.col("arrears").cast(BALANCE).alias("amount_at_risk"),
    )


def amount_at_risk_daily_by_borrower(
    loans: DataFrame, schedule: DataFrame, payments: DataFrame, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """Daily arrears summed over each borrower's loans, with the loans in arrears.

    A loan's arrears enter its borrower's total on the first day of a span and leave it after the
    last. These changes are summed per borrower and day, their running total gives each borrower's
    own spans, and only those are expanded to days: the result's rows, however many loans there are.
    """
    owners = loans.where(F.col("borrower_id").isNotNull()).select("loan_id", "borrower_id")
    spans = _arrears_spans(schedule, payments, as_of).join(owners, "loan_id", "inner")
    change = lambda day, sign: F.struct(day.alias("day"), (F.col("arrears") * sign).alias("amount"), F.lit(sign).alias("n"))
    changes = (
        spans.select("borrower_id", F.explode(F.array(change(F.col("start"), 1), change(F.date_add("end", 1), -1))).alias("c"))
        .groupBy("borrower_id", F.col("c.day").alias("day"))
        .agg(F.sum("c.amount").cast("decimal(35,4)").alias("amount"), F.sum("c.n").alias("n"))
    )
    by_day = Window.partitionBy("borrower_id").orderBy("day")
    upto = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # The last change takes a borrower's last loan out, so every span with loans has a next change.
    totals = changes.select(
        "borrower_id", F.col("day").alias("start"), F.date_sub(F.lead("day").over(by_day), 1).alias("end"),
        F.sum("amount").over(upto).cast(BALANCE).alias("amount_at_risk"), F.sum("n").over(upto).alias("n_loans_at_risk"))
    return totals.where(F.col("n_loans_at_risk") > 0).select(
        "borrower_id", F.explode(F.sequence("start", "end")).alias("day"), "amount_at_risk", "n_loans_at_risk")


def _with_outstanding(pos: DataFrame) -> DataFrame:
    return pos.withColumn(
        "outstanding",
        F.greatest(
            F.coalesce(F.col("scheduled_total"), F.lit(0)) - F.coalesce(F.col("paid_total"), F.lit(0)),
            F.lit(0),
        ).cast(BALANCE),
    )


def portfolio_at_risk(schedule: DataFrame, payments: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Loans, arrears, outstanding and share of outstanding by delinquency bucket."""
    pos = _with_outstanding(loan_positions(schedule, payments, as_of).where("has_instalment"))
    agg = pos.groupBy(bucket_of().alias("bucket")).agg(
        F.count(F.lit(1)).alias("n_loans"),
        F.sum("arrears").alias("arrears"),
        F.sum("outstanding").alias("outstanding"),
    )
    out = bucket_frame(schedule.sparkSession).join(agg, "bucket", "left")
    total = F.sum("outstanding").over(Window.partitionBy())
    return out.select(
        "bucket",
        F.coalesce("n_loans", F.lit(0)).cast("bigint").alias("n_loans"),
        F.coalesce("arrears", F.lit(0)).cast(BALANCE).alias("arrears"),
        F.coalesce("outstanding", F.lit(0)).cast(BALANCE).alias("outstanding"),
        F.when(total > 0, F.coalesce("outstanding", F.lit(0)).cast("double") / total.cast("double"))
        .alias("share"),
        "bucket_order",
    ).orderBy("bucket_order").drop("bucket_order")


def loan_states(loans: DataFrame, borrowers: DataFrame) -> DataFrame:
    """loan_id to the state of its borrower (NULL when unknown)."""
    return loans.select("loan_id", "borrower_id").join(
        borrowers.select("borrower_id", "state"), "borrower_id", "left"
    ).select("loan_id", "state")


def portfolio_at_risk_by_state(
    borrowers: DataFrame, loans: DataFrame, schedule: DataFrame, payments: DataFrame,
    as_of=DEFAULT_AS_OF,
) -> DataFrame:
    """PAR30 by borrower state: outstanding, outstanding more than 30 days past due, ratio."""
    pos = _with_outstanding(loan_positions(schedule, payments, as_of).where("has_instalment"))
    pos = pos.join(loan_states(loans, borrowers), "loan_id", "left")
    par30 = F.when(F.col("days_past_due") > 30, F.col("outstanding")).otherwise(F.lit(0))
    agg = pos.groupBy("state").agg(
        F.count(F.lit(1)).alias("n_loans"),
        F.sum("outstanding").cast(BALANCE).alias("outstanding"),
        F.sum(par30).cast(BALANCE).alias("outstanding_par30"),
    )
    return agg.withColumn(
        "par30_ratio",
        F.when(F.col("outstanding") != 0,
               F.col("outstanding_par30").cast("double") / F.col("outstanding").cast("double")),
    )


def loan_balance_as_of(loans: DataFrame, schedule: DataFrame, payments: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per loan: scheduled, paid, outstanding, arrears and the next due date."""
    pos = loan_positions(schedule, payments, as_of)
    j = loans.select("loan_id").join(pos, "loan_id", "left")
    sched = F.coalesce(F.col("scheduled_total"), F.lit(0)).cast(DUE)
    paid = F.coalesce(F.col("paid_total"), F.lit(0)).cast(PAID)
    return j.select(
        "loan_id",
        sched.alias("scheduled_total"),
        paid.alias("paid_total"),
        F.greatest(sched - paid, F.lit(0)).cast("decimal(26,4)").alias("outstanding"),
        F.coalesce(F.col("arrears"), F.lit(0)).cast(BALANCE).alias("arrears"),
        "next_due_date",
    )


def loans_paid_in_full(schedule: DataFrame, payments: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Loans whose payments through ``as_of`` cover their whole schedule."""
    pos = loan_positions(schedule, payments, as_of).where(
        F.col("has_instalment") & (F.col("paid_total") >= F.col("scheduled_total"))
    )
    return pos.select(
        "loan_id",
        F.col("scheduled_total").cast(DUE).alias("scheduled_total"),
        F.col("paid_total").cast(PAID).alias("paid_total"),
        "paid_off_date",
        "last_due_date",
        (F.col("paid_off_date") < F.col("last_due_date")).alias("early"),
    )


def loans_never_paid(loans: DataFrame, schedule: DataFrame, payments: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Loans with no payment row at all, with what has fallen due by ``as_of``."""
    unpaid = loans.select("loan_id", "borrower_id", "date_of_release").join(
        payments.select("loan_id").distinct(), "loan_id", "left_anti"
    )
    due = kept_instalments(schedule, as_of).groupBy("loan_id").agg(
        F.sum("expected_payment_amount").alias("amount_due"),
        F.count(F.lit(1)).alias("n_instalments_due"),
    )
    return unpaid.join(due, "loan_id", "left").select(
        "loan_id", "borrower_id", "date_of_release",
        F.coalesce("amount_due", F.lit(0)).cast(DUE).alias("amount_due"),
        F.coalesce("n_instalments_due", F.lit(0)).cast("bigint").alias("n_instalments_due"),
    )


def overpaid_loans(schedule: DataFrame, payments: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Loans whose payments through ``as_of`` exceed everything scheduled for them."""
    pos = loan_positions(schedule, payments, as_of).where(F.col("last_payment_date").isNotNull())
    sched = F.coalesce(F.col("scheduled_total"), F.lit(0)).cast(DUE)
    return pos.where(F.col("paid_total") > sched).select(
        "loan_id",
        sched.alias("scheduled_total"),
        F.col("paid_total").cast(PAID).alias("paid_total"),
        (F.col("paid_total") - sched).cast("decimal(26,4)").alias("excess"),
    )


def payment_gaps(schedule: DataFrame, payments: DataFrame, as_of=DEFAULT_AS_OF, n: int = 60) -> DataFrame:
    """Loans in arrears with no payment in the ``n`` days ending at ``as_of``."""
    a = as_date(as_of)
    pos = loan_positions(kept_instalments(schedule, as_of), payments, as_of).where(F.col("arrears") > 0)
    quiet = F.col("last_payment_date").isNull() | (F.col("last_payment_date") <= F.date_sub(a, n))
    return pos.where(quiet).select(
        "loan_id",
        "arrears",
        F.col("days_past_due").cast("int").alias("days_past_due"),
        "last_payment_date",
        F.datediff(a, F.col("last_payment_date")).alias("days_since_payment"),
    )


def borrower_exposure(
    borrowers: DataFrame, loans: DataFrame, schedule: DataFrame, payments: DataFrame,
    as_of=DEFAULT_AS_OF,
) -> DataFrame:
    """Per borrower: loans, amount lent, outstanding, arrears and worst days past due."""
    pos = _with_outstanding(loan_positions(schedule, payments, as_of))
    per_loan = loans.where(F.col("borrower_id").isNotNull()).select(
        "loan_id", "borrower_id", "loan_amount"
    ).join(pos.select("loan_id", "outstanding", "arrears", "days_past_due"), "loan_id", "left")
    agg = per_loan.groupBy("borrower_id").agg(
        F.count(F.lit(1)).alias("n_loans"),
        F.sum("loan_amount").cast("decimal(35,2)").alias("loan_amount"),
        F.coalesce(F.sum("outstanding"), F.lit(0)).cast(BALANCE).alias("outstanding"),
        F.coalesce(F.sum("arrears"), F.lit(0)).cast(BALANCE).alias("arrears"),
        F.coalesce(F.max("days_past_due"), F.lit(0)).cast("int").alias("max_days_past_due"),
    )
    return agg.join(borrowers.select("borrower_id", "state"), "borrower_id", "left").select(
        "borrower_id", "state", "n_loans", "loan_amount", "outstanding", "arrears", "max_days_past_due"
    )


def maturity_profile(loans: DataFrame, schedule: DataFrame, payments: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Loans by month of maturity: amount lent, outstanding, and how many have matured."""
    bal = loan_balance_as_of(loans, schedule, payments, as_of).select("loan_id", "outstanding")
    j = loans.select("loan_id", "maturity_date", "loan_amount").join(bal, "loan_id", "left")
    return j.groupBy(F.trunc("maturity_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_loans"),
        F.sum("loan_amount").cast("decimal(35,2)").alias("loan_amount"),
        F.coalesce(F.sum("outstanding"), F.lit(0)).cast("decimal(26,4)").alias("outstanding"),
        F.count_if(F.col("maturity_date") <= as_date(as_of)).alias("n_matured"),
    )


def expected_collections(schedule: DataFrame, payments: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Instalment amounts still to collect after ``as_of``, by month, net of prepayment.

    Payments through ``as_of`` settle instalments oldest first, so what remains of a
    day's dues is the part of its running total above the loan's payments to date.
    Instalments of one day fall in one month, so day totals give the same sums.
    """
    a = as_date(as_of)
    led = daily_ledger(schedule, payments, as_of).withColumn(
        "paid_total", F.sum("paid").over(Window.partitionBy("loan_id"))
    )
    remaining = F.least(
        F.greatest(F.col("cum_due") - F.col("paid_total"), F.lit(0)), F.col("due")
    )
    per_loan = (
        led.where((F.col("due") > 0) & (F.trunc("day", "month") > F.trunc(a, "month")))
        .groupBy("loan_id", F.trunc("day", "month").alias("month"))
        .agg(F.sum(remaining).alias("expected"))
        .where(F.col("expected") > 0)
    )
    return per_loan.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_loans"), F.sum("expected").cast(BALANCE).alias("expected")
    )


def payment_behavior(loans: DataFrame, schedule: DataFrame, payments: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per borrower: instalments paid on time, paid late, still open, and the worst delay."""
    fifo = par_days_fifo(schedule, payments, as_of)
    owners = loans.where(F.col("borrower_id").isNotNull()).select("loan_id", "borrower_id")
    settled = F.col("settled_date").isNotNull()
    return fifo.join(owners, "loan_id", "inner").groupBy("borrower_id").agg(
        F.count_if(settled & (F.col("par_days") == 0)).alias("n_on_time"),
        F.count_if(settled & (F.col("par_days") > 0)).alias("n_late"),
        F.count_if(~settled).alias("n_open"),
        F.max("par_days").cast("int").alias("worst_delay"),
    )


def dpd_quantiles_approx(
    borrowers: DataFrame, loans: DataFrame, schedule: DataFrame, payments: DataFrame,
    as_of=DEFAULT_AS_OF, accuracy: int = 10000,
) -> DataFrame:
    """Approximate median, 90th and 99th percentile of days past due by state.

    ``percentile_approx`` keeps a bounded sketch per state and merges sketches
    map-side, so a state holding most loans still needs no single-task sort; with
    the default accuracy the rank error is at most n / 10000.
    """
    od = overdue_loans(schedule, payments, as_of).join(loan_states(loans, borrowers), "loan_id", "left")
    q = F.percentile_approx("days_past_due", [0.5, 0.9, 0.99], accuracy)
    return od.groupBy("state").agg(F.count(F.lit(1)).alias("n_loans"), q.alias("q")).select(
        "state", "n_loans",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


# DuckDB statements of the arrears rules at as_of 2025-05-31, used by tests as
# independent checks. Settlement is found by a plain range join (every payment day at
# or after which the running payments reach the instalment's running dues).
_KEPT_SQL = """
kept_inst AS (
    SELECT loan_id, schedule_id, expected_payment_date AS due, expected_payment_amount AS amt
    FROM payment_schedule
    WHERE loan_id IS NOT NULL AND expected_payment_date IS NOT NULL
      AND expected_payment_amount > 0 AND expected_payment_date <= DATE '2025-05-31'
),
kept_pay AS (
    SELECT loan_id, date_paid, amount_paid FROM loan_payment
    WHERE date_paid IS NOT NULL AND amount_paid IS NOT NULL AND date_paid <= DATE '2025-05-31'
),
cum_inst AS (
    SELECT *, SUM(amt) OVER (PARTITION BY loan_id ORDER BY due, schedule_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_due
    FROM kept_inst
),
paid AS (SELECT loan_id, SUM(amount_paid) AS paid_total FROM kept_pay GROUP BY loan_id)
"""

OVERDUE_LOANS_SQL = "WITH " + _KEPT_SQL + """
SELECT c.loan_id,
       CAST(SUM(c.amt) - COALESCE(MAX(p.paid_total), 0) AS DECIMAL(25,4)) AS arrears,
       CAST(date_diff('day', MIN(CASE WHEN c.cum_due > COALESCE(p.paid_total, 0) THEN c.due END),
                      DATE '2025-05-31') AS INTEGER) AS days_past_due
FROM cum_inst c LEFT JOIN paid p ON c.loan_id = p.loan_id
GROUP BY c.loan_id
HAVING SUM(c.amt) - COALESCE(MAX(p.paid_total), 0) > 0
"""

_FIFO_CTES = """,
pay_days AS (
    SELECT loan_id, day, SUM(paid) OVER (PARTITION BY loan_id ORDER BY day
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_paid
    FROM (SELECT loan_id, date_paid AS day, SUM(amount_paid) AS paid FROM kept_pay GROUP BY 1, 2)
),
settled AS (
    SELECT c.schedule_id, MIN(d.day) AS settled_date
    FROM cum_inst c JOIN pay_days d ON d.loan_id = c.loan_id AND d.cum_paid >= c.cum_due
    GROUP BY c.schedule_id
),
fifo AS (
    SELECT c.loan_id, c.schedule_id, c.due AS expected_payment_date, s.settled_date,
           CAST(GREATEST(date_diff('day', c.due, COALESCE(s.settled_date, DATE '2025-05-31')), 0) AS INTEGER)
               AS par_days
    FROM cum_inst c LEFT JOIN settled s ON c.schedule_id = s.schedule_id
),
over AS (
    SELECT c.loan_id, CAST(SUM(c.amt) - COALESCE(MAX(p.paid_total), 0) AS DECIMAL(25,4)) AS arrears,
           CAST(date_diff('day', MIN(CASE WHEN c.cum_due > COALESCE(p.paid_total, 0) THEN c.due END),
                          DATE '2025-05-31') AS INTEGER) AS days_past_due
    FROM cum_inst c LEFT JOIN paid p ON c.loan_id = p.loan_id
    GROUP BY c.loan_id HAVING SUM(c.amt) - COALESCE(MAX(p.paid_total), 0) > 0
),
sched AS (
    SELECT loan_id, SUM(expected_payment_amount) AS scheduled_total FROM payment_schedule
    WHERE loan_id IS NOT NULL AND expected_payment_date IS NOT NULL AND expected_payment_amount > 0
    GROUP BY 1
),
states AS (
    SELECT l.loan_id, b.state FROM loan_table l LEFT JOIN borrower_table b ON l.borrower_id = b.borrower_id
)
"""

PAR_DAYS_FIFO_SQL = "WITH " + _KEPT_SQL + _FIFO_CTES + "SELECT * FROM fifo"

PAYMENT_BEHAVIOR_SQL = "WITH " + _KEPT_SQL + _FIFO_CTES + """
SELECT l.borrower_id,
       COUNT(*) FILTER (WHERE f.settled_date IS NOT NULL AND f.par_days = 0) AS n_on_time,
       COUNT(*) FILTER (WHERE f.settled_date IS NOT NULL AND f.par_days > 0) AS n_late,
       COUNT(*) FILTER (WHERE f.settled_date IS NULL) AS n_open,
       MAX(f.par_days) AS worst_delay
FROM fifo f JOIN loan_table l ON f.loan_id = l.loan_id
WHERE l.borrower_id IS NOT NULL
GROUP BY l.borrower_id
"""

PORTFOLIO_AT_RISK_BY_STATE_SQL = "WITH " + _KEPT_SQL + _FIFO_CTES + """,
loans AS (
    SELECT s.loan_id, st.state, o.days_past_due,
           CAST(GREATEST(s.scheduled_total - COALESCE(p.paid_total, 0), 0) AS DECIMAL(25,4)) AS outstanding
    FROM sched s LEFT JOIN paid p ON s.loan_id = p.loan_id LEFT JOIN over o ON s.loan_id = o.loan_id
    LEFT JOIN states st ON s.loan_id = st.loan_id
),
agg AS (
    SELECT state, COUNT(*) AS n_loans, CAST(SUM(outstanding) AS DECIMAL(25,4)) AS outstanding,
           CAST(SUM(CASE WHEN days_past_due > 30 THEN outstanding ELSE 0 END) AS DECIMAL(25,4)) AS outstanding_par30
    FROM loans GROUP BY state
)
SELECT *, CASE WHEN outstanding <> 0 THEN CAST(outstanding_par30 AS DOUBLE) / CAST(outstanding AS DOUBLE) END
    AS par30_ratio
FROM agg
"""

BORROWER_EXPOSURE_SQL = "WITH " + _KEPT_SQL + _FIFO_CTES + """,
loans AS (
    SELECT l.loan_id, l.borrower_id, l.loan_amount,
           GREATEST(COALESCE(s.scheduled_total, 0) - COALESCE(p.paid_total, 0), 0) AS outstanding,
           COALESCE(o.arrears, 0) AS arrears, COALESCE(o.days_past_due, 0) AS dpd
    FROM loan_table l LEFT JOIN sched s ON l.loan_id = s.loan_id LEFT JOIN paid p ON l.loan_id = p.loan_id
    LEFT JOIN over o ON l.loan_id = o.loan_id
    WHERE l.borrower_id IS NOT NULL
)
SELECT x.borrower_id, b.state, COUNT(*) AS n_loans, CAST(SUM(x.loan_amount) AS DECIMAL(35,2)) AS loan_amount,
       CAST(SUM(x.outstanding) AS DECIMAL(25,4)) AS outstanding, CAST(SUM(x.arrears) AS DECIMAL(25,4)) AS arrears,
       CAST(MAX(x.dpd) AS INTEGER) AS max_days_past_due
FROM loans x LEFT JOIN borrower_table b ON x.borrower_id = b.borrower_id
GROUP BY x.borrower_id, b.state
"""

PAYMENT_GAPS_SQL = "WITH " + _KEPT_SQL + _FIFO_CTES + """,
last_paid AS (SELECT loan_id, MAX(date_paid) AS d FROM kept_pay GROUP BY 1)
SELECT o.loan_id, o.arrears, o.days_past_due, lp.d AS last_payment_date,
       CAST(date_diff('day', lp.d, DATE '2025-05-31') AS INTEGER) AS days_since_payment
FROM over o LEFT JOIN last_paid lp ON o.loan_id = lp.loan_id
WHERE lp.d IS NULL OR lp.d <= DATE '2025-04-01'
"""

OVERPAID_LOANS_SQL = "WITH " + _KEPT_SQL + _FIFO_CTES + """
SELECT p.loan_id, CAST(COALESCE(s.scheduled_total, 0) AS DECIMAL(25,2)) AS scheduled_total,
       CAST(p.paid_total AS DECIMAL(25,4)) AS paid_total,
       CAST(p.paid_total - COALESCE(s.scheduled_total, 0) AS DECIMAL(26,4)) AS excess
FROM paid p LEFT JOIN sched s ON p.loan_id = s.loan_id
WHERE p.paid_total > COALESCE(s.scheduled_total, 0)
"""

LOANS_NEVER_PAID_SQL = "WITH " + _KEPT_SQL + """
SELECT l.loan_id, l.borrower_id, l.date_of_release,
       CAST(COALESCE(k.amt, 0) AS DECIMAL(25,2)) AS amount_due, COALESCE(k.n, 0) AS n_instalments_due
FROM loan_table l
LEFT JOIN (SELECT loan_id, SUM(amt) AS amt, COUNT(*) AS n FROM kept_inst GROUP BY 1) k ON l.loan_id = k.loan_id
WHERE NOT EXISTS (SELECT 1 FROM loan_payment p WHERE p.loan_id = l.loan_id)
"""

MATURITY_PROFILE_SQL = "WITH " + _KEPT_SQL + _FIFO_CTES + """
SELECT CAST(date_trunc('month', l.maturity_date) AS DATE) AS month, COUNT(*) AS n_loans,
       CAST(SUM(l.loan_amount) AS DECIMAL(35,2)) AS loan_amount,
       CAST(SUM(GREATEST(COALESCE(s.scheduled_total, 0) - COALESCE(p.paid_total, 0), 0)) AS DECIMAL(26,4)) AS outstanding,
       COUNT(*) FILTER (WHERE l.maturity_date <= DATE '2025-05-31') AS n_matured
FROM loan_table l LEFT JOIN sched s ON l.loan_id = s.loan_id LEFT JOIN paid p ON l.loan_id = p.loan_id
GROUP BY 1
"""

AMOUNT_AT_RISK_DAILY_SQL = "WITH " + _KEPT_SQL + """,
events AS (
    SELECT loan_id, due AS day, amt AS due, 0 AS paid FROM kept_inst
    UNION ALL
    SELECT loan_id, date_paid, 0, amount_paid FROM kept_pay
),
days AS (SELECT loan_id, day, SUM(due) AS due, SUM(paid) AS paid FROM events GROUP BY 1, 2),
running AS (
    SELECT loan_id, day,
           SUM(due) OVER w - SUM(paid) OVER w AS balance,
           LEAD(day) OVER (PARTITION BY loan_id ORDER BY day) AS next_day
    FROM days
    WINDOW w AS (PARTITION BY loan_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT loan_id, CAST(d AS DATE) AS day, CAST(balance AS DECIMAL(25,4)) AS amount_at_risk
FROM running,
     LATERAL unnest(generate_series(CAST(day AS TIMESTAMP),
                                    CAST(COALESCE(next_day - 1, DATE '2025-05-31') AS TIMESTAMP),
                                    INTERVAL 1 DAY)) AS t(d)
WHERE balance > 0
"""

PORTFOLIO_AT_RISK_SQL = "WITH " + _KEPT_SQL + """,
valid_inst AS (
    SELECT loan_id, expected_payment_date AS due, expected_payment_amount AS amt FROM payment_schedule
    WHERE loan_id IS NOT NULL AND expected_payment_date IS NOT NULL AND expected_payment_amount > 0
),
sched AS (SELECT loan_id, SUM(amt) AS scheduled_total FROM valid_inst GROUP BY 1),
over AS (
    SELECT c.loan_id, SUM(c.amt) - COALESCE(MAX(p.paid_total), 0) AS arrears,
           date_diff('day', MIN(CASE WHEN c.cum_due > COALESCE(p.paid_total, 0) THEN c.due END),
                     DATE '2025-05-31') AS days_past_due
    FROM cum_inst c LEFT JOIN paid p ON c.loan_id = p.loan_id
    GROUP BY c.loan_id HAVING SUM(c.amt) - COALESCE(MAX(p.paid_total), 0) > 0
),
loans AS (
    SELECT s.loan_id, GREATEST(s.scheduled_total - COALESCE(p.paid_total, 0), 0) AS outstanding,
           COALESCE(o.arrears, 0) AS arrears,
           CASE WHEN o.loan_id IS NULL THEN 'current' WHEN o.days_past_due <= 30 THEN '1-30'
                WHEN o.days_past_due <= 60 THEN '31-60' WHEN o.days_past_due <= 90 THEN '61-90'
                ELSE 'over_90' END AS bucket
    FROM sched s LEFT JOIN paid p ON s.loan_id = p.loan_id LEFT JOIN over o ON s.loan_id = o.loan_id
),
agg AS (
    SELECT b.bucket, COUNT(l.loan_id) AS n_loans, COALESCE(SUM(l.arrears), 0) AS arrears,
           COALESCE(SUM(l.outstanding), 0) AS outstanding
    FROM (VALUES ('current'), ('1-30'), ('31-60'), ('61-90'), ('over_90')) b(bucket)
    LEFT JOIN loans l ON l.bucket = b.bucket GROUP BY 1
)
SELECT bucket, n_loans, CAST(arrears AS DECIMAL(25,4)) AS arrears, CAST(outstanding AS DECIMAL(25,4)) AS outstanding,
       CASE WHEN SUM(outstanding) OVER () > 0
            THEN CAST(CAST(outstanding AS DECIMAL(25,4)) AS DOUBLE)
                 / CAST(CAST(SUM(outstanding) OVER () AS DECIMAL(38,4)) AS DOUBLE) END AS share
FROM agg
"""

LOANS_PAID_IN_FULL_SQL = "WITH " + _KEPT_SQL + """,
valid_inst AS (
    SELECT loan_id, expected_payment_date AS due, expected_payment_amount AS amt FROM payment_schedule
    WHERE loan_id IS NOT NULL AND expected_payment_date IS NOT NULL AND expected_payment_amount > 0
),
sched AS (SELECT loan_id, SUM(amt) AS scheduled_total, MAX(due) AS last_due FROM valid_inst GROUP BY 1),
pay_days AS (
    SELECT loan_id, day, SUM(paid) OVER (PARTITION BY loan_id ORDER BY day
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_paid
    FROM (SELECT loan_id, date_paid AS day, SUM(amount_paid) AS paid FROM kept_pay GROUP BY 1, 2)
)
SELECT s.loan_id, CAST(s.scheduled_total AS DECIMAL(25,2)) AS scheduled_total,
       CAST(p.paid_total AS DECIMAL(25,4)) AS paid_total,
       (SELECT MIN(d.day) FROM pay_days d WHERE d.loan_id = s.loan_id AND d.cum_paid >= s.scheduled_total) AS paid_off_date,
       s.last_due AS last_due_date,
       (SELECT MIN(d.day) FROM pay_days d WHERE d.loan_id = s.loan_id AND d.cum_paid >= s.scheduled_total) < s.last_due AS early
FROM sched s JOIN paid p ON s.loan_id = p.loan_id
WHERE p.paid_total >= s.scheduled_total
"""

EXPECTED_COLLECTIONS_SQL = "WITH " + _KEPT_SQL + """,
all_inst AS (
    SELECT loan_id, schedule_id, expected_payment_date AS due, expected_payment_amount AS amt,
           SUM(expected_payment_amount) OVER (PARTITION BY loan_id ORDER BY expected_payment_date, schedule_id
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_due
    FROM payment_schedule
    WHERE loan_id IS NOT NULL AND expected_payment_date IS NOT NULL AND expected_payment_amount > 0
),
left_to_pay AS (
    SELECT i.loan_id, CAST(date_trunc('month', i.due) AS DATE) AS month,
           LEAST(GREATEST(i.cum_due - COALESCE(p.paid_total, 0), 0), i.amt) AS expected
    FROM all_inst i LEFT JOIN paid p ON i.loan_id = p.loan_id
    WHERE i.due >= DATE '2025-06-01'
),
per_loan AS (SELECT loan_id, month, SUM(expected) AS expected FROM left_to_pay GROUP BY 1, 2 HAVING SUM(expected) > 0)
SELECT month, COUNT(*) AS n_loans, CAST(SUM(expected) AS DECIMAL(25,4)) AS expected FROM per_loan GROUP BY 1
"""

LOAN_BALANCE_AS_OF_SQL = "WITH " + _KEPT_SQL + """,
valid_inst AS (
    SELECT loan_id, expected_payment_date AS due, expected_payment_amount AS amt FROM payment_schedule
    WHERE loan_id IS NOT NULL AND expected_payment_date IS NOT NULL AND expected_payment_amount > 0
),
sched AS (
    SELECT loan_id, SUM(amt) AS scheduled_total,
           MIN(CASE WHEN due > DATE '2025-05-31' THEN due END) AS next_due_date
    FROM valid_inst GROUP BY 1
),
due_now AS (SELECT loan_id, SUM(amt) AS due_total FROM kept_inst GROUP BY 1)
SELECT l.loan_id,
       CAST(COALESCE(s.scheduled_total, 0) AS DECIMAL(25,2)) AS scheduled_total,
       CAST(COALESCE(p.paid_total, 0) AS DECIMAL(25,4)) AS paid_total,
       CAST(GREATEST(COALESCE(s.scheduled_total, 0) - COALESCE(p.paid_total, 0), 0) AS DECIMAL(26,4)) AS outstanding,
       CAST(GREATEST(COALESCE(d.due_total, 0) - COALESCE(p.paid_total, 0), 0) AS DECIMAL(25,4)) AS arrears,
       s.next_due_date
FROM loan_table l
LEFT JOIN sched s ON l.loan_id = s.loan_id
LEFT JOIN paid p ON l.loan_id = p.loan_id
LEFT JOIN due_now d ON l.loan_id = d.loan_id
"""


AMOUNT_AT_RISK_DAILY_BY_BORROWER_SQL = (
    "WITH daily AS (" + AMOUNT_AT_RISK_DAILY_SQL + """)
SELECT l.borrower_id, d.day, CAST(SUM(d.amount_at_risk) AS DECIMAL(25,4)) AS amount_at_risk,
       COUNT(*) AS n_loans_at_risk
FROM daily d JOIN loan_table l ON d.loan_id = l.loan_id
WHERE l.borrower_id IS NOT NULL
GROUP BY l.borrower_id, d.day
""")
