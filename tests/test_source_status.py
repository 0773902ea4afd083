"""Source statuses for landed files and sheet grids, on made-up inputs."""

import datetime as dt

from parlake.sources.batch import Batch, source_status

XLSX = "application/vnd.openxmlformats-officedocument.spreadsheetml.sheet"
SHEET = "application/vnd.google-apps.spreadsheet"
T0 = dt.datetime(2025, 6, 1)


def test_landed_and_grid_statuses(spark):
    # Every file below is invented for the test; "corrupt.xlsx" is deliberately not a workbook.
    files = [
        ("zero.csv", b""),
        ("header_only.csv", b"borrower_id,state,city,zip_code,created_at\n"),
        ("corrupt.xlsx", b"PK\x03\x04 truncated"),
        ("renamed.csv", "﻿loan_id(fk),payment_id(pk),Paid_on,Value\nL1,P1,2025-06-01,5\n".encode()),
        ("short.csv", b"borrower_id,loan_id\nB1,L1\n"),
        ("ok.csv", "﻿loan_id(fk),payment_id(pk),Amount_paid,Date_paid\r\nL1,P1,2025-06-01,5\r\n".encode()),
    ]
    manifest = spark.createDataFrame(
        [("zero.csv", "text/csv", "loan_table", 1), ("header_only.csv", "text/csv", "borrower_table", 2),
         ("corrupt.xlsx", XLSX, "loan_payment", 3), ("renamed.csv", "text/csv", "loan_payment", 4),
         ("short.csv", "text/csv", "loan_table", 5), ("ok.csv", "text/csv", "loan_payment", 6),
         ("grid.json", SHEET, "borrower_table", 7)],
        "path string, mime_type string, target_table string, load_seq int",
    )
    grid = [["borrower_id", "state", "city", "zip_code"]] + [[f"B{i}", "S", "", "1"] for i in range(1200)]
    batch = Batch(
        manifest=manifest,
        staged={t: spark.createDataFrame([], s) for t, s in {
            "borrower_table": "source_path string, line_no bigint, borrower_id string, state string, city string, zip_code string, created_at string",
            "loan_table": "source_path string, line_no bigint, borrower_id string, loan_id string, date_of_release string, term string, interest_rate string, loan_amount string, downpayment string, payment_frequency string, maturity_date string",
            "payment_schedule": "source_path string, line_no bigint, loan_id string, schedule_id string, expected_payment_date string, expected_payment_amount string",
            "loan_payment": "source_path string, line_no bigint, loan_id_fk string, payment_id_pk string, amount_paid string, date_paid string",
        }.items()},
        landed_files=spark.createDataFrame(
            [(p, T0, len(c), c) for p, c in files],
            "path string, modification_time timestamp, length bigint, content binary"),
        sheet_exports=spark.createDataFrame(
            [("grid.json", "Sheet1!A1:D1201", grid), ("grid.json", "Notes!A1:A1", [["x"]])],
            "path string, range string, values array<array<string>>"),
    )
    got = {r.path: (r.status, r.n_rows) for r in source_status(batch).collect()}
    assert got == {
        "zero.csv": ("empty", 0),
        "header_only.csv": ("empty", 0),
        "corrupt.xlsx": ("unreadable", 0),
        "renamed.csv": ("bad_schema", 0),
        "short.csv": ("bad_schema", 0),
        "ok.csv": ("loaded", 1),
        "grid.json": ("loaded", 999),
    }
