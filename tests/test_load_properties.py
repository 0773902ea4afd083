"""The load's reasons against a row-by-row brute force, on random small batches."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from parlake.model import BORROWER, LOAN
from parlake.operators.load import LoadRun
from parlake.sources.batch import Batch

TS = dt.datetime(2025, 7, 1)
# Made-up keys, including NULL, empty text, a case twin and a padded twin.
BORROWER_KEYS = st.sampled_from([None, "", "B1", "b1", "B2", " B2", "B3"])
LOAN_KEYS = st.sampled_from([None, "", "L1", "L2", "l2", "L3"])


def brute_force(borrowers, loans, stored_b, stored_l):
    """Rows in source order; the first reason that applies, else loaded."""
    out_b, seen, loaded_b = [], set(), set()
    for key in borrowers:
        k = key or None
        if k is None:
            out_b.append("missing_key")
        elif k in stored_b:
            out_b.append("already_loaded")
        elif k in seen:
            out_b.append("duplicate_in_batch")
        else:
            seen.add(k)
            loaded_b.add(k)
            out_b.append("loaded")
    parents = stored_b | loaded_b
    out_l, seen = [], set()
    for key, parent in loans:
        k, p = key or None, parent or None
        if k is None:
            out_l.append("missing_key")
        elif p is not None and p not in parents:
            out_l.append("orphan")
        elif k in stored_l:
            out_l.append("already_loaded")
        elif k in seen:
            out_l.append("duplicate_in_batch")
        else:
            seen.add(k)
            out_l.append("loaded")
    return out_b, out_l


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    borrowers=st.lists(BORROWER_KEYS, min_size=1, max_size=8),
    loans=st.lists(st.tuples(LOAN_KEYS, BORROWER_KEYS), min_size=1, max_size=8),
    stored_b=st.sets(st.sampled_from(["B1", "B3"])),
    stored_l=st.sets(st.sampled_from(["L1", "L3"])),
)
def test_reasons_match_brute_force(spark, borrowers, loans, stored_b, stored_l):
    manifest = spark.createDataFrame(
        [("b2.csv", "text/csv", "borrower_table", 2), ("b1.csv", "text/csv", "borrower_table", 1),
         ("l.csv", "text/csv", "loan_table", 3)],
        "path string, mime_type string, target_table string, load_seq int",
    )
    # Split the borrower rows over two sources; load_seq, not the path, sets the order.
    half = len(borrowers) // 2
    b_rows = [("b1.csv", i + 2, k, "S", "C", "1", None) for i, k in enumerate(borrowers[:half])]
    b_rows += [("b2.csv", i + 2, k, "S", "C", "1", None) for i, k in enumerate(borrowers[half:])]
    batch = Batch(
        manifest=manifest,
        staged={
            "borrower_table": spark.createDataFrame(
                b_rows, "source_path string, line_no bigint, borrower_id string, state string, "
                        "city string, zip_code string, created_at string"),
            "loan_table": spark.createDataFrame(
                [("l.csv", i + 2, p, k, None, None, None, None, None, None, None)
                 for i, (k, p) in enumerate(loans)],
                "source_path string, line_no bigint, borrower_id string, loan_id string, "
                "date_of_release string, term string, interest_rate string, loan_amount string, "
                "downpayment string, payment_frequency string, maturity_date string"),
            "payment_schedule": spark.createDataFrame(
                [], "source_path string, line_no bigint, loan_id string, schedule_id string, "
                    "expected_payment_date string, expected_payment_amount string"),
            "loan_payment": spark.createDataFrame(
                [], "source_path string, line_no bigint, loan_id_fk string, payment_id_pk string, "
                    "amount_paid string, date_paid string"),
        },
        landed_files=spark.createDataFrame([], "path string, modification_time timestamp, length bigint, content binary"),
        sheet_exports=spark.createDataFrame([], "path string, range string, values array<array<string>>"),
    )
    stored = {
        "borrower_table": spark.createDataFrame([(k, "S", "C", "1", TS) for k in stored_b], BORROWER.schema),
        "loan_table": spark.createDataFrame(
            [(k, None, None, None, None, None, None, None, None, TS) for k in stored_l], LOAN.schema),
    }
    run = LoadRun(batch, None, TS, dry=True, stored=stored)
    got_b = {(r.source_path, r.position): r.outcome for r in run.classify("borrower_table").collect()}
    got_l = {r.position: r.outcome for r in run.classify("loan_table").collect()}
    want_b, want_l = brute_force(borrowers[:half] + borrowers[half:], loans, stored_b, stored_l)
    order = [("b1.csv", i + 2) for i in range(half)] + [("b2.csv", i + 2) for i in range(len(borrowers) - half)]
    assert [got_b[k] for k in order] == want_b
    assert [got_l[i + 2] for i in range(len(loans))] == want_l
