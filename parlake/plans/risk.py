"""The chance that a loan which is not yet seriously late will be, learned from earlier months.

Past dates, ``STEP`` days apart, show loans as they stood then and what became of them 90 days
later. A model fitted to those outcomes scores the loans as they stand at ``as_of``. Payments
dated after ``as_of`` are dropped before anything else, and the latest date that the model learns
from lies 90 days back, so no score draws on what was not known by then.

Scale. Instalments and payments are summed per loan and day first. Each loan then carries its days
as one array, at most as long as the calendar, from which its standing at every date is read,
for a batch of loans at once.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parlake.plans.ledger import daily_ledger, kept_payments, valid_instalments
from parlake.session import cut_lineage

HORIZON = 90
SERIOUS = 30  # days past due
STEP, DATES = 30, 8

FEATURES = ["days_past_due", "first_open_age", "since_payment", "usual_gap", "arrears_share", "paid_share_30", "paid_share_90",
            "late_share", "due_ahead_share", "age", "left_share"]


def loan_days(schedule: DataFrame, payments: DataFrame, as_of) -> DataFrame:
    """One row per loan with an instalment: its days in order, with what fell due and was paid in total by each."""
    days = daily_ledger(schedule, payments, as_of).select(
        "loan_id", F.struct("day", *[F.col(c).cast("double").alias(c) for c in ("due", "paid", "cum_due", "cum_paid")]).alias("d"))
    return days.groupBy("loan_id").agg(F.sort_array(F.collect_list("d")).alias("days")).where(F.exists("days", lambda d: d["due"] > 0))


class Standing:
    """How a batch of loans, each with its days in order, stood at any date; one value per loan.

    Amounts are compared in cents, so that running totals held as doubles settle instalments exactly.
    """

    def __init__(self, days: pa.ListArray):
        flat, self.n = days.flatten(), len(days)
        self.loan = np.repeat(np.arange(self.n), days.value_lengths().to_numpy())
        self.day = flat.field("day").cast(pa.int32()).to_numpy().astype(np.int64)
        self.due, self.paid, self.cum_due, self.cum_paid = (flat.field(c).to_numpy(zero_copy_only=False) for c in ("due", "paid", "cum_due", "cum_paid"))
        self.is_due = self.due > 0
        self.scheduled = self.at(self.last(self.day > -10**9), self.cum_due, 0.0)

    def total(self, which: np.ndarray, amounts: np.ndarray | None = None) -> np.ndarray:
        """Per loan, the amounts (without them, the number) of the days in ``which``."""
        return np.bincount(self.loan[which], None if amounts is None else amounts[which], self.n)

    def last(self, which: np.ndarray) -> np.ndarray:
        """Per loan, the place of its last day in ``which``, or -1."""
        places, found = np.flatnonzero(which), np.full(self.n, -1)
        np.maximum.at(found, self.loan[places], places)
        return found

    def first(self, which: np.ndarray) -> np.ndarray:
        places = np.flatnonzero(which)
        loans, at = np.unique(self.loan[places], return_index=True)
        found = np.full(self.n, -1)
        found[loans] = places[at]
        return found

    @staticmethod
    def at(places: np.ndarray, values: np.ndarray, missing) -> np.ndarray:
        return np.where(places >= 0, values[places], missing) if len(values) else np.full(len(places), missing)

    def arrears(self, date: int) -> tuple[np.ndarray, ...]:
        """Due and paid in total, arrears, place of the first open instalment's day, and days past due."""
        past = self.day <= date
        due, paid = np.round(self.total(past, self.due), 2), np.round(self.total(past, self.paid), 4)
        arrears = np.maximum(np.round(due - paid, 4), 0)
        first_open = self.first(self.is_due & (np.round(self.cum_due - paid[self.loan], 4) > 0))
        return due, paid, arrears, first_open, np.where(arrears > 0, date - self.at(first_open, self.day, date), 0)

    def features(self, date: int) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Which loans are to be scored at a date, and the model's features of all."""
        def share(part, whole):
            return np.minimum(np.divide(part, whole, out=np.full(self.n, 3.0), where=whole != 0), 3.0)

        past = self.day <= date
        due, paid, arrears, first_open, days_past_due = self.arrears(date)
        fell_due, pays = past & self.is_due, past & (self.paid != 0)
        n_due, n_pays = self.total(fell_due), self.total(pays)
        last_pay = self.at(self.last(pays), self.day, 0)
        gaps = np.divide(last_pay - self.at(self.first(pays), self.day, 0), n_pays - 1, out=np.full(self.n, 999.0), where=n_pays > 1)
        recent = lambda amounts, n: self.total(past & (self.day > date - n), amounts)
        ahead = (self.day > date) & (self.day <= date + HORIZON - SERIOUS)
        left = self.scheduled - paid
        return (n_due > 0) & (np.round(left, 4) > 0) & (days_past_due <= SERIOUS), {
            "days_past_due": days_past_due,
            "first_open_age": np.where(first_open >= 0, date - self.at(first_open, self.day, 0), -999),
            "since_payment": np.where(n_pays > 0, date - last_pay, 999),
            "usual_gap": gaps,
            "arrears_share": share(arrears * n_due, due),
            "paid_share_30": share(recent(self.paid, 30), recent(self.due, 30)),
            "paid_share_90": share(recent(self.paid, 90), recent(self.due, 90)),
            "late_share": share(self.total(fell_due & (self.cum_paid < self.cum_due)), n_due),
            "due_ahead_share": share(self.total(ahead, self.due) * n_due, due),
            "age": date - self.at(self.first(fell_due), self.day, date),
            "left_share": share(left, self.scheduled),
        }


def at_risk(loans: DataFrame, dates: list[dt.date], known: bool) -> DataFrame:
    """The loans to be scored at each date with the model's features and, where ``known``, whether they slipped (1 or 0)."""
    numbers = [(d - dt.date(1970, 1, 1)).days for d in dates]

    def read(batches):
        for batch in batches:
            loans = Standing(batch.column("days"))
            for date in numbers:
                scored, features = loans.features(date)
                slipped = loans.arrears(date + HORIZON)[-1] > SERIOUS if known else np.zeros(loans.n)
                columns = [pa.array(c[scored].astype(float)) for c in (slipped, *features.values())]
                yield pa.RecordBatch.from_arrays([batch.column("loan_id").filter(pa.array(scored)), *columns], ["loan_id", "slipped", *features])

    return loans.mapInArrow(read, ", ".join(["loan_id string", "slipped double", *(f"{f} double" for f in FEATURES)]))


def arrears_risk_scores(schedule: DataFrame, payments: DataFrame, as_of) -> DataFrame:
    """Loans with money outstanding and at most 30 days past due at ``as_of``, with their chance of being over 30 days past due 90 days on.

    Where no earlier date shows both loans that slipped and loans that did not, all loans get the share that slipped (0 without any).
    """
    as_of = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))
    known = kept_payments(payments, as_of)
    loans = cut_lineage(loan_days(valid_instalments(schedule), known, as_of))
    back = [as_of - dt.timedelta(days=HORIZON + STEP * i) for i in range(DATES)]
    examples = cut_lineage(at_risk(loans, back, known=True).drop("loan_id"))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    now = at_risk(loans, [as_of], known=False).withColumn("days", F.col("days_past_due").cast("int"))
    share, n_kinds = examples.agg(F.avg("slipped"), F.count_distinct("slipped")).first()
    if n_kinds < 2:
        return now.select("loan_id", F.col("days").alias("days_past_due"), F.lit(share or 0.0).alias("score"))
    model = GBTClassifier(labelCol="slipped", maxIter=20, maxDepth=4, stepSize=0.2, seed=0).fit(assembler.transform(examples))
    scored = model.transform(assembler.transform(now))
    return scored.select("loan_id", F.col("days").alias("days_past_due"), vector_to_array("probability")[1].alias("score"))
