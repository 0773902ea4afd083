"""The keyed load on a small made-up batch covering each rejection rule."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from parlake.model import BORROWER
from parlake.operators.load import LoadRun, Warehouse, dedupe_first_wins, table_counts
from parlake.sources.batch import Batch, classified_sources

TS = dt.datetime(2025, 7, 1)


def make_batch(spark):
    # All rows below are invented for the test.
    manifest = spark.createDataFrame(
        [("b.csv", "text/csv", "borrower_table", 1), ("l.csv", "text/csv", "loan_table", 2),
         ("p.csv", "text/csv", "loan_payment", 3), ("s.csv", "text/csv", "payment_schedule", 4),
         ("x.pdf", "application/pdf", "loan_payment", 5), ("g.csv", "text/csv", "guarantor_table", 6),
         ("gone.csv", "text/csv", "borrower_table", 7)],
        "path string, mime_type string, target_table string, load_seq int",
    )
    borrowers = spark.createDataFrame(
        [("b.csv", 2, "B1", "S", "X", "00123", "2025-06-01 10:00:00"),
         ("b.csv", 3, "B1", "S", "Y", "00123", None),
         ("b.csv", 4, "B9", "S", "Z", "1", None),
         ("b.csv", 5, None, "S", "Z", "1", None),
         ("b.csv", 6, "b1", "S", "X", "1234567890123456789012345", "junk")],
        "source_path string, line_no bigint, borrower_id string, state string, city string, zip_code string, created_at string",
    )
    loans = spark.createDataFrame(
        [("l.csv", 2, "BZ", "L8", "2022-01-05", "12", "10", "1000", "0", "monthly", "2/5/2022"),
         ("l.csv", 3, "B1", "L8", "2022-01-05", "12.5", "12.345", "1000", "100", "monthly", "2/29/2023"),
         ("l.csv", 4, None, "L9", "5 Jan 2022", "6", "1234.5", "1,200.50", "0", "weekly", None)],
        "source_path string, line_no bigint, borrower_id string, loan_id string, date_of_release string, "
        "term string, interest_rate string, loan_amount string, downpayment string, "
        "payment_frequency string, maturity_date string",
    )
    schedule = spark.createDataFrame(
        [("s.csv", 2, "L8", "S1", "2022-02-05", "500"),
         ("s.csv", 3, "LZ", "S2", "2022-02-05", "500"),
         ("s.csv", 4, None, "S3", "TBD", "N/A")],
        "source_path string, line_no bigint, loan_id string, schedule_id string, "
        "expected_payment_date string, expected_payment_amount string",
    )
    payments = spark.createDataFrame(
        [("p.csv", 2, "L8", "P1", "2/15/2022", "5000"),
         ("p.csv", 3, "L8", "P2", "2/29/2023", "5000"),
         ("p.csv", 4, None, "P3", "2022-02-01", "1"),
         ("p.csv", 5, "LZ", "P4", "2022-02-01", "1"),
         ("p.csv", 6, "L9", "P1", "2022-02-02", "7")],
        "source_path string, line_no bigint, loan_id_fk string, payment_id_pk string, amount_paid string, date_paid string",
    )
    landed_files = spark.createDataFrame([], "path string, modification_time timestamp, length bigint, content binary")
    exports = spark.createDataFrame([], "path string, range string, values array<array<string>>")
    return Batch(
        manifest=manifest,
        staged={"borrower_table": borrowers, "loan_table": loans,
                "payment_schedule": schedule, "loan_payment": payments},
        landed_files=landed_files, sheet_exports=exports,
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.append("borrower_table", spark.createDataFrame(
        [("B9", "S", "Z", "1", dt.datetime(2024, 1, 1))], BORROWER.schema))
    return wh


def outcomes(run, table):
    return {(r.source_path, r.position): r.outcome for r in run.classify(table).collect()}


def test_statuses(spark):
    status, rows = classified_sources(make_batch(spark))
    got = {r.path: r.status for r in status.collect()}
    assert got == {"b.csv": "loaded", "l.csv": "loaded", "p.csv": "loaded", "s.csv": "loaded",
                   "x.pdf": "unsupported", "g.csv": "unknown_table", "gone.csv": "missing"}
    assert rows.count() == 5 + 3 + 3 + 5


def test_reasons_and_values(spark, warehouse):
    run = LoadRun(make_batch(spark), warehouse, TS)
    run.run()
    assert outcomes(run, "borrower_table") == {
        ("b.csv", 2): "loaded", ("b.csv", 3): "duplicate_in_batch", ("b.csv", 4): "already_loaded",
        ("b.csv", 5): "missing_key", ("b.csv", 6): "loaded",
    }
    assert outcomes(run, "loan_table") == {
        ("l.csv", 2): "orphan", ("l.csv", 3): "loaded", ("l.csv", 4): "loaded",
    }
    assert outcomes(run, "payment_schedule") == {
        ("s.csv", 2): "loaded", ("s.csv", 3): "orphan", ("s.csv", 4): "loaded",
    }
    assert outcomes(run, "loan_payment") == {
        ("p.csv", 2): "loaded", ("p.csv", 3): "invalid_date", ("p.csv", 4): "missing_key",
        ("p.csv", 5): "orphan", ("p.csv", 6): "duplicate_in_batch",
    }
    b = {r.borrower_id: r for r in warehouse.read("borrower_table").collect()}
    assert b["B1"].city == "X" and b["B1"].created_at == dt.datetime(2025, 6, 1, 10)
    assert b["b1"].zip_code == "12345678901234567890" and b["b1"].created_at == TS
    assert b["B9"].created_at == dt.datetime(2024, 1, 1)
    loans = {r.loan_id: r for r in warehouse.read("loan_table").collect()}
    assert loans["L8"].term == 13 and loans["L8"].interest_rate == Decimal("12.35")
    assert loans["L8"].maturity_date is None and loans["L9"].interest_rate is None
    assert loans["L9"].loan_amount is None and loans["L9"].date_of_release == dt.date(2022, 1, 5)
    p1 = warehouse.read("loan_payment").where("payment_id = 'P1'").collect()
    assert len(p1) == 1 and p1[0].date_paid == dt.date(2022, 2, 15) and p1[0].amount_paid == Decimal("5000.0000")
    rej = run.rejects().collect()
    assert len(rej) == 16 - 7
    assert sum(r.n_loaded + r.n_rejected for r in run.reconcile().collect()) == 16


def test_rerun_adds_nothing(spark, warehouse):
    LoadRun(make_batch(spark), warehouse, TS).run()
    before = sorted(tuple(r) for r in warehouse.read("borrower_table").collect())
    counts = {r.table_name: r.n_rows for r in table_counts(warehouse).collect()}
    again = LoadRun(make_batch(spark), warehouse, dt.datetime(2025, 8, 1)).run()
    assert {r.outcome for r in again.collect()} <= {"already_loaded", "duplicate_in_batch", "missing_key",
                                                     "orphan", "invalid_date"}
    assert {r.table_name: r.n_rows for r in table_counts(warehouse).collect()} == counts
    assert sorted(tuple(r) for r in warehouse.read("borrower_table").collect()) == before


def test_resume_matches_one_run(spark, tmp_path, warehouse):
    full = Warehouse(spark, str(tmp_path / "full"))
    full.append("borrower_table", warehouse.read("borrower_table"))
    LoadRun(make_batch(spark), full, TS).run()

    first = LoadRun(make_batch(spark), warehouse, TS)
    first.classify("borrower_table")
    first.apply("borrower_table")
    loans = first.classify("loan_table").where(F.col("outcome") == "loaded").where("loan_id = 'L8'")
    warehouse.append("loan_table", loans)
    LoadRun(make_batch(spark), warehouse, TS).run()
    for t in ("borrower_table", "loan_table", "payment_schedule", "loan_payment"):
        assert sorted(map(tuple, warehouse.read(t).collect())) == sorted(map(tuple, full.read(t).collect()))


def test_first_wins_in_source_order(spark):
    _, rows = classified_sources(make_batch(spark))
    got = {(r.target_table, r.record_key): (r.position, r.n_rows) for r in dedupe_first_wins(rows).collect()}
    assert got[("borrower_table", "B1")] == (2, 2)
    assert got[("loan_table", "L8")] == (2, 2)
    assert got[("loan_payment", "P1")] == (2, 2)


def test_create_warehouse_then_load(spark, tmp_path):
    from parlake.operators.load import create_warehouse, refresh_catalog

    root = str(tmp_path / "catalog_wh")
    create_warehouse(spark, "lending_test", root)
    create_warehouse(spark, "lending_test", root)
    assert spark.table("lending_test.loan_table").count() == 0
    wh = Warehouse(spark, root)
    LoadRun(make_batch(spark), wh, TS).run()
    refresh_catalog(spark, "lending_test")
    assert spark.table("lending_test.borrower_table").count() == 3
    assert spark.table("lending_test.loan_payment").count() == 1


def test_case_and_accent_insensitive_keys(spark, tmp_path):
    """Under UNICODE_CI_AI, b1 is B1: a later twin is a duplicate, and a child keeps B1."""
    wh = Warehouse(spark, str(tmp_path / "ci"))
    run = LoadRun(make_batch(spark), wh, TS, key_collation="UNICODE_CI_AI")
    run.run()
    assert outcomes(run, "borrower_table")[("b.csv", 6)] == "duplicate_in_batch"
    ids = sorted(r.borrower_id for r in wh.read("borrower_table").collect())
    assert ids == ["B1", "B9"]
    exact = Warehouse(spark, str(tmp_path / "exact"))
    LoadRun(make_batch(spark), exact, TS).run()
    assert sorted(r.borrower_id for r in exact.read("borrower_table").collect()) == ["B1", "B9", "b1"]


def test_child_stores_parent_spelling(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "ci2"))
    batch = make_batch(spark)
    batch.staged["loan_table"] = batch.staged["loan_table"].withColumn(
        "borrower_id", F.when(F.col("loan_id") == "L9", F.lit("b9")).otherwise(F.col("borrower_id"))
    )
    wh.append("borrower_table", spark.createDataFrame([("B9", "S", "Z", "1", dt.datetime(2024, 1, 1))], BORROWER.schema))
    run = LoadRun(batch, wh, TS, key_collation="UNICODE_CI_AI")
    run.run()
    loans = {r.loan_id: r.borrower_id for r in wh.read("loan_table").collect()}
    assert loans["L9"] == "B9"


def _one_source(batch, path):
    return Batch(manifest=batch.manifest.where(F.col("path") == path), staged=batch.staged,
                 landed_files=batch.landed_files, sheet_exports=batch.sheet_exports)


def test_sources_in_sequence_equal_one_load_per_source(spark, tmp_path):
    """One pass in source order gives what loading each source on its own gives."""
    batch = make_batch(spark)
    # Made-up reordering: the loans arrive first, so their borrowers are not there yet,
    # and a second borrower source resends B1.
    batch.manifest = batch.manifest.withColumn(
        "load_seq", F.when(F.col("path") == "l.csv", F.lit(0)).otherwise(F.col("load_seq"))
    ).unionByName(spark.createDataFrame([("b9.csv", "text/csv", "borrower_table", 8)], batch.manifest.schema))
    batch.staged["borrower_table"] = batch.staged["borrower_table"].unionByName(spark.createDataFrame(
        [("b9.csv", 2, "B1", "S", "Q", "2", None), ("b9.csv", 3, "B7", "S", "Q", "2", None),
         ("b9.csv", 4, "B7", "S", "Q", "3", None)], batch.staged["borrower_table"].schema))
    one = Warehouse(spark, str(tmp_path / "one"))
    run = LoadRun(batch, one, TS, sources_in_sequence=True)
    counts = {(r.target_table, r.outcome): r.n_rows for r in run.run().collect()}
    each = Warehouse(spark, str(tmp_path / "each"))
    seq = {}
    for i, r in enumerate(batch.manifest.orderBy("load_seq", "path").collect()):
        part = LoadRun(_one_source(batch, r.path), each, TS, run_name=f"src-{i}")
        for c in part.run().collect():
            seq[(c.target_table, c.outcome)] = seq.get((c.target_table, c.outcome), 0) + c.n_rows
    assert counts == seq
    assert counts[("loan_table", "orphan")] == 2
    assert counts[("borrower_table", "already_loaded")] == 1
    for t in ("borrower_table", "loan_table", "payment_schedule", "loan_payment"):
        assert sorted(map(tuple, one.read(t).collect())) == sorted(map(tuple, each.read(t).collect()))
