"""Landing files read from a folder, and the catalog tables of a warehouse."""

import json

from pyspark.sql import functions as F

from parlake import jobs
from parlake.sources import batch as batches
from parlake.sources import landed


def test_batch_from_files(spark, tmp_path):
    """Borrowers and loans made up for the test."""
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "new borrowers.csv").write_text("borrower_id,state,city,zip_code\nB1,S,C,00001\nB2,S,C,\n")
    grid = {"range": "Sheet1!A1:I2", "majorDimension": "ROWS", "values": [
        ["borrower_id", "loan_id", "released", "term", "rate", "amount", "down", "frequency", "maturity"],
        ["B1", "L1", "2025-06-01", "12", "1.5", "1000", "0", "monthly", "2026-06-01"]]}
    (tmp_path / "loans.json").write_text(json.dumps(grid))
    (tmp_path / "in" / "no bytes.csv").write_bytes(b"")
    manifest = spark.createDataFrame(
        [("in/new borrowers.csv", batches.CSV_MIME, "borrower_table", 1), ("loans.json", batches.SHEET_MIME, "loan_table", 2),
         ("gone.csv", batches.CSV_MIME, "loan_table", 3), ("in/no bytes.csv", batches.CSV_MIME, "loan_table", 4)],
        "path string, mime_type string, target_table string, load_seq int")
    status, rows = batches.classified_sources(batches.Batch.from_files(manifest, str(tmp_path)))
    assert {(r.path, r.status, r.n_rows) for r in status.collect()} == {
        ("in/new borrowers.csv", "loaded", 2), ("loans.json", "loaded", 1), ("gone.csv", "missing", 0),
        ("in/no bytes.csv", "empty", 0)}
    assert {tuple(r.cells[:2]) for r in rows.collect()} == {("B1", "S"), ("B2", "S"), ("B1", "L1")}


def test_long_file_keeps_every_record(spark):
    n = 2 * landed.ROWS_PER_BATCH + 1
    text = "".join(f"{i},x\n" for i in range(n)).encode()
    files = spark.createDataFrame([("a", bytearray(text)), ("b", bytearray(b""))], "path string, content binary")
    found = landed.decode_csv(files).agg(F.count("*"), F.max("position"), F.sum(F.col("cells")[0].cast("long"))).first()
    assert tuple(found) == (n, n, n * (n - 1) // 2)


def test_create_warehouse_again_keeps_rows(spark, sf0001, tmp_path):
    place = {"database": "lending_twice", "location": str(tmp_path / "lending")}
    first = jobs.create_warehouse(spark, sf0001, **place).collect()
    assert jobs.create_warehouse(spark, sf0001, **place).collect() == first
    found = {(r.table_name, r.column_name): r for r in first}
    assert len(found) == 25  # 5 + 10 + 5 + 5
    key = found["loan_payment", "loan_id"]
    assert (key.position, key.data_type, key.max_length, key.required, key.parent_table) == (1, "string", 255, True, "loan_table")
    payments = spark.read.parquet(f"{sf0001}/loan_payment.parquet")
    assert found["loan_payment", "date_paid"].n_values == payments.where("date_paid is not null").count()
    assert found["loan_table", "interest_rate"].data_type == "decimal(5,2)"
