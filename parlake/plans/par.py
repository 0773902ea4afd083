"""The portfolio-at-risk query as the warehouse's analysts wrote it.

It pairs every instalment of a loan with every payment of the same loan (no key links a
payment to an instalment), keeps pairs paid after the due date or without a payment
date, and reports each late pair with the loan's total expected amount over its late
pairs. The quirks are kept on purpose: an instalment counts once per later payment, a
punctual borrower looks late once a later month's payment follows an earlier due date,
never-paid loans are absent, and ``amount_paid`` plays no part.

Plan shape. The pairs are many times more rows than the tables, so the report never shuffles
or sorts them one by one. Instalments and payments are counted per loan and day; each loan then
carries its days as arrays, loans are put in order, and the pairs are written out last. Only
:func:`loan_details`, which shows both sides of every pair, joins the rows themselves. There, a
loan with very many payments is dealt over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

AMOUNT_TOTAL = "decimal(25,2)"


# A loan with more payments than this is joined in parts of about this size.
PART_PAYMENTS = 50_000

# A loan with at most LOAN_PAIRS pairs is put in order as one row; the pairs of others in rows of at most ROW_PAIRS.
LOAN_PAIRS, ROW_PAIRS = 20_000, 1_000


def _pairs(inst: DataFrame, payments: DataFrame, part_payments: int) -> DataFrame:
    """Instalments paired with payments paid after the due date or undated.

    Loans with very many payments are few, so their number of parts is broadcast. Their payments are
    dealt over the parts by payment_id, and their instalments go to every part.
    """
    parts = payments.groupBy("loan_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > part_payments).select(
        "loan_id", F.ceil(F.col("n") / part_payments).cast("int").alias("parts"))
    parts = F.broadcast(parts)
    inst = inst.join(parts, "loan_id", "left").withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1))).drop("parts")
    pay = payments.select("loan_id", "payment_id", "date_paid", "amount_paid").join(parts, "loan_id", "left").withColumn(
        "part", F.coalesce(F.pmod(F.hash("payment_id"), "parts"), F.lit(0))).drop("parts")
    return inst.join(pay, ["loan_id", "part"]).where(
        F.col("date_paid").isNull() | (F.col("date_paid") > F.col("expected_payment_date"))
    ).withColumn("par_days", F.datediff("date_paid", "expected_payment_date"))


def loan_details(
    loans: DataFrame, schedule: DataFrame, payments: DataFrame, part_payments: int = PART_PAYMENTS
) -> DataFrame:
    """Every instalment paired with each late or undated payment of its loan.

    An instalment whose loan has no payment at all keeps one row with NULL payment
    columns; a loan that has payments, none of them late or undated, keeps none. The
    payment keys are made distinct before the anti-join, which combines map-side, so a
    loan holding many payments sends one row per task into that join.
    """
    inst = schedule.select(
        "loan_id", "schedule_id", "expected_payment_date", "expected_payment_amount"
    ).where(F.col("loan_id").isNotNull()).join(loans.select("loan_id", "loan_amount"), "loan_id")
    paired = _pairs(inst, payments, part_payments)
    unpaid = inst.join(payments.select("loan_id").distinct(), "loan_id", "left_anti").select(
        *inst.columns,
        F.lit(None).cast("string").alias("payment_id"),
        F.lit(None).cast("date").alias("date_paid"),
        F.lit(None).cast("decimal(15,4)").alias("amount_paid"),
        F.lit(None).cast("int").alias("par_days"),
    )
    cols = [
        "loan_id", "loan_amount", "schedule_id", "expected_payment_date",
        "expected_payment_amount", "payment_id", "date_paid", "amount_paid", "par_days",
    ]
    return paired.select(*cols).unionByName(unpaid.select(*cols))


def late_days(loans: DataFrame, schedule: DataFrame, payments: DataFrame) -> DataFrame:
    """Each loan that has a late pair, with its total over late pairs and its days.

    An instalment due on day D forms one late pair with each payment dated after D, so
    the total is the sum over due days of (amount due that day) x (payments after D).
    Columns: loan_id, total_amount_at_risk, dues and pays (arrays of day and n, the number of
    instalments or payments of that day; day is NULL for those without a date).
    """
    dues = (
        schedule.join(loans.select("loan_id"), "loan_id", "left_semi")
        .groupBy("loan_id", F.col("expected_payment_date").alias("day"))
        .agg(F.sum("expected_payment_amount").alias("amount"), F.count(F.lit(1)).alias("n"))
        .select("loan_id", "day", F.lit(1).alias("kind"), "amount", "n")
    )
    pays = (
        payments.groupBy("loan_id", F.col("date_paid").alias("day"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select("loan_id", "day", F.lit(0).alias("kind"), F.lit(None).cast(AMOUNT_TOTAL).alias("amount"), "n")
    )
    # From the last day back to the current one; at equal days, instalments come before payments.
    after = Window.partitionBy("loan_id").orderBy(F.col("day").desc(), F.col("kind").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    later = F.coalesce(F.sum(F.when(F.col("kind") == 0, F.col("n"))).over(after), F.lit(0))
    late = (F.col("kind") == 1) & F.col("day").isNotNull() & (F.col("later") > 0)
    day = F.struct("day", "n")
    return dues.unionByName(pays).withColumn("later", later).groupBy("loan_id").agg(
        F.sum(F.when(late, F.col("amount") * F.col("later"))).cast(AMOUNT_TOTAL).alias("total_amount_at_risk"),
        F.max(late).alias("has_late"),
        F.collect_list(F.when(F.col("kind") == 1, day)).alias("dues"),
        F.collect_list(F.when(F.col("kind") == 0, day)).alias("pays"),
    ).where("has_late").drop("has_late")


def par_report(
    loans: DataFrame, schedule: DataFrame, payments: DataFrame, loan_pairs: int = LOAN_PAIRS, row_pairs: int = ROW_PAIRS
) -> DataFrame:
    """Late pairs of every loan that has one, with the loan's total amount at risk.

    Sorted by loan_id, then par_days with NULLs first; repeated rows are kept. A loan's pairs are
    put in order within its row. Those of a loan with very many are spread over rows of equal
    par_days instead, so that no row and no task has to hold them all.
    """
    none = F.lit(None).cast("int")
    count = lambda days: F.aggregate(days, F.lit(0).cast("bigint"), lambda total, d: total + d["n"])
    large = count("dues") * count("pays") > loan_pairs
    spread = F.flatten(F.transform("dues", lambda d: F.transform(
        F.filter("pays", lambda p: p["day"].isNull() | (p["day"] > d["day"])),
        lambda p: F.struct(F.datediff(p["day"], d["day"]).alias("par_days"), (d["n"] * p["n"]).alias("n")))))
    each = lambda days: F.flatten(F.transform(days, lambda d: F.array_repeat(d["day"], d["n"].cast("int"))))
    rows = late_days(loans, schedule, payments).select(
        "loan_id", "total_amount_at_risk",
        F.when(~large, each("dues")).alias("due_days"), F.when(~large, each("pays")).alias("pay_days"),
        F.when(large, spread).otherwise(F.array(F.struct(none.alias("par_days"), F.lit(1).cast("bigint").alias("n")))).alias("spread"))
    rows = rows.select("loan_id", "total_amount_at_risk", "due_days", "pay_days", F.inline("spread")).withColumn(
        "done", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n") - 1, F.lit(row_pairs).cast("bigint"))))
    in_order = rows.orderBy(F.col("loan_id").asc(), F.col("par_days").asc_nulls_first())
    # Without NULLs, an array of numbers is sorted several times faster; those of undated payments go first.
    dated = F.filter("pay_days", lambda p: p.isNotNull())
    pairs = F.flatten(F.transform(F.filter("due_days", lambda d: d.isNotNull()), lambda d: F.transform(
        F.filter("dated", lambda p: p > d), lambda p: F.coalesce(F.datediff(p, d), F.lit(0)))))
    undated = F.array_repeat(none, (F.size("due_days") * (F.size("pay_days") - F.size("dated"))).cast("int"))
    repeated = F.array_repeat("par_days", F.least(F.col("n") - F.col("done"), F.lit(row_pairs)).cast("int"))
    return in_order.withColumn("dated", dated).select(
        "loan_id", "total_amount_at_risk",
        F.when(F.col("due_days").isNull(), repeated).otherwise(F.concat(undated, F.sort_array(pairs))).alias("days")
    ).select("loan_id", F.explode("days").alias("par_days"), "total_amount_at_risk")
