"""Business reports over the warehouse: payers, maturities, geography, data quality."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parlake.model import WAREHOUSE
from parlake.plans.ledger import DEFAULT_AS_OF, PAID, as_date


def top_paying_borrowers(loans: DataFrame, payments: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` borrowers who paid the most over all their loans; ties by borrower_id.

    Totals combine map-side per borrower; the top k is a bounded ordered take, so only
    k rows per partition ever reach the final ranking.
    """
    owners = loans.where(F.col("borrower_id").isNotNull()).select("loan_id", "borrower_id")
    # One row per loan meets the owners, so a loan with a large share of payments is no hot key.
    totals = (
        payments.groupBy("loan_id").agg(F.sum("amount_paid").alias("amount_paid"))
        .join(owners, "loan_id", "inner")
        .groupBy("borrower_id")
        .agg(F.coalesce(F.sum("amount_paid"), F.lit(0)).cast(PAID).alias("total_paid"))
    )
    top = totals.orderBy(F.col("total_paid").desc(), F.col("borrower_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("total_paid").desc(), F.col("borrower_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "borrower_id", "total_paid")


def loans_nearing_maturity(loans: DataFrame, as_of=DEFAULT_AS_OF, n: int = 30) -> DataFrame:
    """Loans maturing between ``as_of`` and ``as_of`` + ``n`` days, both included."""
    a = as_date(as_of)
    return loans.where(F.col("maturity_date").between(a, F.date_add(a, n))).select(
        "loan_id", "borrower_id", "maturity_date",
        F.datediff("maturity_date", a).alias("days_to_maturity"),
    )


def loans_by_geography(borrowers: DataFrame, loans: DataFrame) -> DataFrame:
    """Loan count and amount lent per state, per city and per ZIP code of the borrower.

    The three levels are produced by one aggregation over (level, value) pairs, so the
    loans are read and shuffled once.
    """
    j = loans.select("borrower_id", "loan_amount").join(
        borrowers.select("borrower_id", "state", "city", "zip_code"), "borrower_id", "left"
    )
    levels = F.explode(
        F.array(
            *[
                F.struct(F.lit(name).alias("level"), F.col(name).alias("value"))
                for name in ("state", "city", "zip_code")
            ]
        )
    )
    return (
        j.select(levels.alias("g"), "loan_amount")
        .groupBy(F.col("g.level").alias("level"), F.col("g.value").alias("value"))
        .agg(
            F.count(F.lit(1)).alias("n_loans"),
            F.sum("loan_amount").cast("decimal(35,2)").alias("loan_amount"),
        )
    )


def payments_drilldown(borrowers: DataFrame, loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Payment counts and totals rolled up state > city > ZIP code, with a grand total."""
    j = (
        payments.groupBy("loan_id").agg(F.count(F.lit(1)).alias("n"), F.sum("amount_paid").alias("amount_paid"))
        .join(loans.select("loan_id", "borrower_id"), "loan_id", "left")
        .join(borrowers.select("borrower_id", "state", "city", "zip_code"), "borrower_id", "left")
    )
    return j.rollup("state", "city", "zip_code").agg(
        F.grouping_id().cast("int").alias("grouping_level"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_payments"),
        F.sum("amount_paid").cast(PAID).alias("total_paid"),
    ).select("state", "city", "zip_code", "grouping_level", "n_payments", "total_paid")


def rejects_by_source(run_sources: DataFrame, run_rejects: DataFrame) -> DataFrame:
    """Rejected rows per source and reason, over all load runs and in the source's latest run.

    Rates are shares of the rows read from the source; they are NULL where none were read.
    Rejects are counted per run before they meet the sources, so a feed that gives much of
    the log costs one row per run and reason.
    """
    runs = run_sources.groupBy("source_path", "load_ts").agg(F.sum("n_read").alias("n_read"))
    sources = runs.groupBy(F.col("source_path").alias("_path")).agg(
        F.sum("n_read").alias("all_read"), F.max(F.struct("load_ts", "n_read")).alias("latest")
    )
    rejects = run_rejects.groupBy("source_path", "reason", "load_ts").agg(F.count(F.lit(1)).alias("n"))
    in_latest = F.when(F.col("load_ts") == F.col("latest.load_ts"), F.col("n")).otherwise(0)
    counted = rejects.join(sources, F.col("source_path").eqNullSafe(F.col("_path")), "left").groupBy("source_path", "reason").agg(
        F.count("load_ts").alias("n_runs"), F.sum("n").alias("n_rejected"),
        F.max("all_read").alias("all_read"), F.max("latest.n_read").alias("latest_read"),
        F.when(F.max("latest").isNotNull(), F.sum(in_latest)).alias("latest_rejected"),
    )
    rate = lambda part, whole: F.when(F.col(whole) > 0, F.col(part) / F.col(whole))
    return counted.select(
        "source_path", "reason", "n_runs", "n_rejected", rate("n_rejected", "all_read").alias("reject_rate"),
        "latest_rejected", rate("latest_rejected", "latest_read").alias("latest_rate"),
    )


def loans_without_schedule(loans: DataFrame, schedule: DataFrame, payments: DataFrame) -> DataFrame:
    """Loans with no instalment at all, with what has been paid on them."""
    bare = loans.select("loan_id", "borrower_id", "loan_amount").join(
        schedule.select("loan_id").distinct(), "loan_id", "left_anti"
    )
    paid = payments.groupBy("loan_id").agg(
        F.count(F.lit(1)).alias("n_payments"), F.sum("amount_paid").alias("total_paid")
    )
    return bare.join(paid, "loan_id", "left").select(
        "loan_id", "borrower_id", "loan_amount",
        F.coalesce("n_payments", F.lit(0)).cast("bigint").alias("n_payments"),
        F.col("total_paid").cast(PAID).alias("total_paid"),
    )


def schedule_vs_loan_terms(loans: DataFrame, schedule: DataFrame) -> DataFrame:
    """Each loan's schedule against its terms; raw differences, no tolerance."""
    per_loan = schedule.where(F.col("loan_id").isNotNull()).groupBy("loan_id").agg(
        F.count(F.lit(1)).alias("n_instalments"),
        F.sum("expected_payment_amount").cast("decimal(25,2)").alias("scheduled_total"),
        F.max("expected_payment_date").alias("last_due_date"),
    )
    financed = (F.col("loan_amount") - F.col("downpayment")).cast("decimal(26,2)")
    return loans.join(per_loan, "loan_id", "inner").select(
        "loan_id", "n_instalments", "scheduled_total",
        financed.alias("financed"),
        (F.col("scheduled_total") - financed).cast("decimal(27,2)").alias("difference"),
        "last_due_date", "maturity_date", "term", "payment_frequency",
    )


def duplicate_payment_suspects(payments: DataFrame) -> DataFrame:
    """Payments of one loan on one day for the same amount: possible double entries.

    Groups are counted first, which combines map-side; payment ids are collected only
    for the groups holding two or more payments, so no list is built for the many
    groups of one.
    """
    keys = ["loan_id", "date_paid", "amount_paid"]
    dated = payments.where(F.col("date_paid").isNotNull() & F.col("amount_paid").isNotNull())
    suspects = dated.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_payments")).where(F.col("n_payments") >= 2)
    return (
        dated.select(*keys, "payment_id")
        .join(suspects, keys, "inner")
        .groupBy(*keys, "n_payments")
        .agg(F.sort_array(F.collect_list("payment_id")).alias("payment_ids"))
        .select(*keys, "n_payments", "payment_ids")
    )


def payments_before_release(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Payments dated before their loan was released.

    Loans are looked up in a hash table, so payments are not sorted; a loan may hold very many.
    """
    j = payments.select("payment_id", "loan_id", "date_paid").where(F.col("date_paid").isNotNull()).join(
        loans.select("loan_id", "date_of_release").where(F.col("date_of_release").isNotNull()).hint("shuffle_hash"),
        "loan_id", "inner",
    )
    return j.where(F.col("date_paid") < F.col("date_of_release")).select(
        "payment_id", "loan_id", "date_paid", "date_of_release",
        F.datediff("date_of_release", "date_paid").alias("days_before"),
    )


def borrowers_without_loans(borrowers: DataFrame, loans: DataFrame) -> DataFrame:
    """Stored borrowers that no loan refers to (exact comparison)."""
    return borrowers.join(
        loans.where(F.col("borrower_id").isNotNull()).select("borrower_id").distinct(), "borrower_id", "left_anti"
    ).select("borrower_id", "state", "city", "zip_code", "created_at")


def fold_text(text: str | None) -> str | None:
    """Canonical decomposition, combining marks removed, then full case folding."""
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFD", text)
    return "".join(c for c in decomposed if not unicodedata.category(c).startswith("M")).casefold()


@F.pandas_udf(T.StringType())
def fold_key(keys: pd.Series) -> pd.Series:
    return keys.map(fold_text, na_action="ignore")


def key_collisions_ci(
    borrowers: DataFrame, loans: DataFrame, schedule: DataFrame, payments: DataFrame
) -> DataFrame:
    """Stored keys that are distinct as given but equal ignoring case and accents.

    Keys of ASCII letters only fold to lower case; a vectorised helper folds the others. Nearly all
    keys stand alone, so a first pass counts short hashes of the folded keys, and only keys whose
    hash occurs again are compared as text. The hashes are shuffled before they are counted:
    combining them earlier would fill memory and save nothing.
    """
    frames = {"borrower_table": borrowers, "loan_table": loans,
              "payment_schedule": schedule, "loan_payment": payments}
    keys = None
    for t in WAREHOUSE:
        k = frames[t.name].select(F.lit(t.name).alias("table_name"), F.col(t.key).alias("key_value"))
        keys = k if keys is None else keys.unionByName(k)
    ascii_only = F.octet_length("key_value") == F.char_length("key_value")
    keys = keys.where(ascii_only).withColumn("folded", F.lower("key_value")).unionByName(
        keys.where(~ascii_only).withColumn("folded", fold_key("key_value"))
    ).withColumn("hash", F.xxhash64("table_name", "folded"))
    repeated = keys.select("hash").repartition("hash").groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    keys = keys.join(repeated.select("hash").hint("shuffle_hash"), "hash").drop("hash").distinct()
    groups = (
        keys.groupBy("table_name", "folded")
        .agg(F.count(F.lit(1)).alias("group_size"), F.min("key_value").alias("group_key"))
        .where(F.col("group_size") >= 2)
    )
    return keys.join(groups, ["table_name", "folded"], "inner").select(
        "table_name", "key_value", "group_key", "group_size"
    )


def audit_warehouse(
    borrowers: DataFrame, loans: DataFrame, schedule: DataFrame, payments: DataFrame
) -> DataFrame:
    """NULL keys, duplicate keys, NULL parents and orphans in each warehouse table."""
    frames = {"borrower_table": borrowers, "loan_table": loans,
              "payment_schedule": schedule, "loan_payment": payments}
    out = None
    for t in WAREHOUSE:
        df = frames[t.name]
        key = F.col(t.key)
        base = df.agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(key.isNull()).alias("n_null_key"),
            (F.count(key) - F.countDistinct(key)).alias("n_duplicate_key"),
            *(
                [F.count_if(F.col(t.parent_key).isNull()).alias("n_null_parent")]
                if t.parent_key else [F.lit(None).cast("bigint").alias("n_null_parent")]
            ),
        )
        if t.parent_key:
            parents = frames[t.parent_table].select(F.col(TABLE_KEYS[t.parent_table]).alias("pk"))
            orphans = (
                df.where(F.col(t.parent_key).isNotNull())
                .select(F.col(t.parent_key).alias("pk"))
                .join(parents.where(F.col("pk").isNotNull()).distinct(), "pk", "left_anti")
                .agg(F.count(F.lit(1)).alias("n_orphan"))
            )
        else:
            orphans = df.sparkSession.range(1).select(F.lit(None).cast("bigint").alias("n_orphan"))
        row = _side_by_side(base, orphans)
        row = row.select(F.lit(t.name).alias("table_name"), "n_rows", "n_null_key",
                         "n_duplicate_key", "n_null_parent", "n_orphan")
        out = row if out is None else out.unionByName(row)
    return out


TABLE_KEYS = {t.name: t.key for t in WAREHOUSE}


def _side_by_side(a: DataFrame, b: DataFrame) -> DataFrame:
    """Put two one-row aggregates on one row (joined on a constant)."""
    return a.withColumn("_one", F.lit(1)).join(b.withColumn("_one", F.lit(1)), "_one").drop("_one")


# DuckDB statements of the simple reports, used by tests as independent checks.
TOP_PAYING_BORROWERS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_paid DESC, borrower_id) AS INTEGER) AS rank,
       borrower_id, total_paid
FROM (
    SELECT l.borrower_id, CAST(COALESCE(SUM(p.amount_paid), 0) AS DECIMAL(25,4)) AS total_paid
    FROM loan_payment p JOIN loan_table l ON p.loan_id = l.loan_id
    WHERE l.borrower_id IS NOT NULL
    GROUP BY l.borrower_id
) t
ORDER BY total_paid DESC, borrower_id
LIMIT 10
"""

LOANS_NEARING_MATURITY_SQL = """
SELECT loan_id, borrower_id, maturity_date,
       CAST(date_diff('day', DATE '2025-05-31', maturity_date) AS INTEGER) AS days_to_maturity
FROM loan_table
WHERE maturity_date BETWEEN DATE '2025-05-31' AND DATE '2025-05-31' + INTERVAL 30 DAY
"""

LOANS_BY_GEOGRAPHY_SQL = """
WITH j AS (
    SELECT b.state, b.city, b.zip_code, l.loan_amount
    FROM loan_table l LEFT JOIN borrower_table b ON l.borrower_id = b.borrower_id
)
SELECT 'state' AS level, state AS value, COUNT(*) AS n_loans,
       CAST(SUM(loan_amount) AS DECIMAL(35,2)) AS loan_amount FROM j GROUP BY state
UNION ALL
SELECT 'city', city, COUNT(*), CAST(SUM(loan_amount) AS DECIMAL(35,2)) FROM j GROUP BY city
UNION ALL
SELECT 'zip_code', zip_code, COUNT(*), CAST(SUM(loan_amount) AS DECIMAL(35,2)) FROM j GROUP BY zip_code
"""

PAYMENTS_BEFORE_RELEASE_SQL = """
SELECT p.payment_id, p.loan_id, p.date_paid, l.date_of_release,
       CAST(date_diff('day', p.date_paid, l.date_of_release) AS INTEGER) AS days_before
FROM loan_payment p JOIN loan_table l ON p.loan_id = l.loan_id
WHERE p.date_paid < l.date_of_release
"""

BORROWERS_WITHOUT_LOANS_SQL = """
SELECT b.borrower_id, b.state, b.city, b.zip_code, b.created_at
FROM borrower_table b
WHERE NOT EXISTS (SELECT 1 FROM loan_table l WHERE l.borrower_id = b.borrower_id)
"""

LOANS_WITHOUT_SCHEDULE_SQL = """
SELECT l.loan_id, l.borrower_id, l.loan_amount,
       (SELECT COUNT(*) FROM loan_payment p WHERE p.loan_id = l.loan_id) AS n_payments,
       (SELECT CAST(SUM(amount_paid) AS DECIMAL(25,4)) FROM loan_payment p WHERE p.loan_id = l.loan_id) AS total_paid
FROM loan_table l
WHERE NOT EXISTS (SELECT 1 FROM payment_schedule s WHERE s.loan_id = l.loan_id)
"""


PAYMENTS_DRILLDOWN_SQL = """
SELECT b.state, b.city, b.zip_code, CAST(GROUPING(b.state, b.city, b.zip_code) AS INTEGER) AS grouping_level,
       COUNT(*) AS n_payments, CAST(SUM(p.amount_paid) AS DECIMAL(25,4)) AS total_paid
FROM loan_payment p
LEFT JOIN loan_table l ON p.loan_id = l.loan_id
LEFT JOIN borrower_table b ON l.borrower_id = b.borrower_id
GROUP BY ROLLUP (b.state, b.city, b.zip_code)
"""

DUPLICATE_PAYMENT_SUSPECTS_SQL = """
SELECT loan_id, date_paid, amount_paid, COUNT(*) AS n_payments, list_sort(list(payment_id)) AS payment_ids
FROM loan_payment WHERE date_paid IS NOT NULL AND amount_paid IS NOT NULL
GROUP BY 1, 2, 3 HAVING COUNT(*) >= 2
"""

SCHEDULE_VS_LOAN_TERMS_SQL = """
SELECT l.loan_id, s.n AS n_instalments, CAST(s.tot AS DECIMAL(25,2)) AS scheduled_total,
       CAST(l.loan_amount - l.downpayment AS DECIMAL(26,2)) AS financed,
       CAST(CAST(s.tot AS DECIMAL(25,2)) - (l.loan_amount - l.downpayment) AS DECIMAL(27,2)) AS difference,
       s.last_due AS last_due_date, l.maturity_date, l.term, l.payment_frequency
FROM loan_table l JOIN (
    SELECT loan_id, COUNT(*) AS n, SUM(expected_payment_amount) AS tot, MAX(expected_payment_date) AS last_due
    FROM payment_schedule WHERE loan_id IS NOT NULL GROUP BY 1
) s ON l.loan_id = s.loan_id
"""

AUDIT_WAREHOUSE_SQL = """
SELECT 'borrower_table' AS table_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE borrower_id IS NULL) AS n_null_key,
       COUNT(borrower_id) - COUNT(DISTINCT borrower_id) AS n_duplicate_key,
       CAST(NULL AS BIGINT) AS n_null_parent, CAST(NULL AS BIGINT) AS n_orphan
FROM borrower_table
UNION ALL
SELECT 'loan_table', COUNT(*), COUNT(*) FILTER (WHERE loan_id IS NULL), COUNT(loan_id) - COUNT(DISTINCT loan_id),
       COUNT(*) FILTER (WHERE borrower_id IS NULL),
       COUNT(*) FILTER (WHERE borrower_id IS NOT NULL AND NOT EXISTS (
           SELECT 1 FROM borrower_table b WHERE b.borrower_id = loan_table.borrower_id))
FROM loan_table
UNION ALL
SELECT 'payment_schedule', COUNT(*), COUNT(*) FILTER (WHERE schedule_id IS NULL),
       COUNT(schedule_id) - COUNT(DISTINCT schedule_id), COUNT(*) FILTER (WHERE loan_id IS NULL),
       COUNT(*) FILTER (WHERE loan_id IS NOT NULL AND NOT EXISTS (
           SELECT 1 FROM loan_table l WHERE l.loan_id = payment_schedule.loan_id))
FROM payment_schedule
UNION ALL
SELECT 'loan_payment', COUNT(*), COUNT(*) FILTER (WHERE payment_id IS NULL),
       COUNT(payment_id) - COUNT(DISTINCT payment_id), COUNT(*) FILTER (WHERE loan_id IS NULL),
       COUNT(*) FILTER (WHERE loan_id IS NOT NULL AND NOT EXISTS (
           SELECT 1 FROM loan_table l WHERE l.loan_id = loan_payment.loan_id))
FROM loan_payment
"""
