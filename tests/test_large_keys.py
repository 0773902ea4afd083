"""Reports that read every key or payment: what they return, and that they do not sort or group all of it."""

from parlake.model import WAREHOUSE
from parlake.plans import reports
from tests.golden import golden_tables


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_keys_are_compared_as_text_only_where_hashes_repeat(spark):
    """All keys are made up for the test; one is stored twice, which is no collision."""
    keys = {"borrower_table": ["e1", "E1", "É1", "b2", "b2"], "loan_table": ["e1", "straße", "STRASSE"],
            "payment_schedule": ["x", None], "loan_payment": ["y"]}
    frames = [spark.createDataFrame([(k,) for k in keys[t.name]], f"{t.key} string") for t in WAREHOUSE]
    out = reports.key_collisions_ci(*frames)
    assert sorted(tuple(r) for r in out.collect()) == [
        ("borrower_table", "E1", "E1", 3), ("borrower_table", "e1", "E1", 3), ("borrower_table", "É1", "E1", 3),
        ("loan_table", "STRASSE", "STRASSE", 2), ("loan_table", "straße", "STRASSE", 2)]
    assert "ShuffledHashJoin" in plan_of(out)


def test_payments_are_not_sorted_to_find_their_release_date(spark):
    _, loans, _, payments = golden_tables(spark)
    plan = plan_of(reports.payments_before_release(loans, payments))
    assert "ShuffledHashJoin" in plan and "Sort" not in plan.replace("SortMerge", "Sort")
