"""What a load changed in the portfolio: the morning list for collections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parlake.operators.load import LoadRun
from parlake.plans.arrears import overdue_loans
from parlake.plans.ledger import BALANCE


def touched_loans(run: LoadRun) -> DataFrame:
    """The loans for which a run loaded an instalment or a payment."""
    loaded = [run.classify(t).where(F.col("outcome") == "loaded").select("loan_id") for t in ("payment_schedule", "loan_payment")]
    return loaded[0].unionByName(loaded[1]).where(F.col("loan_id").isNotNull()).distinct()


def arrears_after_load(run: LoadRun, as_of) -> DataFrame:
    """Loans whose arrears or days past due at ``as_of`` a finished run changed, before and after it.

    Arrears depend only on a loan's own instalments and payments, so just the loans for which the
    run loaded any are computed, once without and once with its rows. A loan not in arrears has 0 for both.
    """
    wh, loans = run.warehouse, touched_loans(run)

    def overdue(suffix: str, without_run: str | None) -> DataFrame:
        rows = [wh.read(t, without_run).join(loans, "loan_id", "left_semi") for t in ("payment_schedule", "loan_payment")]
        return overdue_loans(*rows, as_of).select(
            "loan_id", F.col("arrears").alias(f"arrears_{suffix}"), F.col("days_past_due").alias(f"days_past_due_{suffix}"))

    both = overdue("before", run.name).join(overdue("after", None), "loan_id", "full")
    or_zero = lambda c, kind: F.coalesce(c, F.lit(0)).cast(kind).alias(c)
    return both.select(
        "loan_id", or_zero("arrears_before", BALANCE), or_zero("arrears_after", BALANCE),
        or_zero("days_past_due_before", "int"), or_zero("days_past_due_after", "int"),
    ).where("arrears_before <> arrears_after or days_past_due_before <> days_past_due_after")
