"""Queries without an exact SQL statement, checked against brute force or exact counts."""

import datetime as dt
import math
import os
import re
import unicodedata

import duckdb

from parlake import jobs
from parlake.model import Tables


def _duck(folder):
    con = duckdb.connect()
    for name in ("borrower_table", "loan_table", "payment_schedule", "loan_payment"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{os.path.join(folder, name)}.parquet'")
    return con


def test_active_borrowers_within_error(spark, sf001):
    exact = dict(_duck(sf001).execute("""
        SELECT CAST(date_trunc('month', p.date_paid) AS DATE), COUNT(DISTINCT l.borrower_id)
        FROM loan_payment p JOIN loan_table l ON p.loan_id = l.loan_id
        WHERE p.date_paid IS NOT NULL AND p.amount_paid IS NOT NULL AND l.borrower_id IS NOT NULL
        GROUP BY 1""").fetchall())
    rows = jobs.active_borrowers_approx(spark, sf001).collect()
    assert {r.month for r in rows} == set(exact)
    for r in rows:
        assert abs(r.n_borrowers_est - exact[r.month]) <= 0.05 * exact[r.month]
        assert 1 <= r.n_borrowers_est <= r.n_payments


def test_dpd_quantiles_within_rank_error(spark, sf001):
    overdue = {r.loan_id: r.days_past_due for r in jobs.overdue_loans(spark, sf001).collect()}
    t = Tables(spark, sf001)
    owner = {r.loan_id: r.borrower_id for r in t.loan_table.select("loan_id", "borrower_id").collect()}
    state = {r.borrower_id: r.state for r in t.borrower_table.select("borrower_id", "state").collect()}
    by_state = {}
    for loan, dpd in overdue.items():
        by_state.setdefault(state.get(owner.get(loan)), []).append(dpd)
    rows = jobs.dpd_quantiles_approx(spark, sf001).collect()
    assert {r.state for r in rows} == set(by_state)
    for r in rows:
        values = sorted(by_state[r.state])
        n = len(values)
        assert r.n_loans == n and r.p50 <= r.p90 <= r.p99
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert got in values
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def _fold(text):
    return "".join(c for c in unicodedata.normalize("NFD", text) if not unicodedata.category(c).startswith("M")).casefold()


def test_key_collisions_match_python(spark, sf001):
    t = Tables(spark, sf001)
    want = set()
    for table, key in (("borrower_table", "borrower_id"), ("loan_table", "loan_id"),
                       ("payment_schedule", "schedule_id"), ("loan_payment", "payment_id")):
        groups = {}
        for r in t.read(table).select(key).where(f"{key} IS NOT NULL").distinct().collect():
            groups.setdefault(_fold(r[0]), []).append(r[0])
        for members in groups.values():
            if len(members) > 1:
                want |= {(table, m, min(members), len(members)) for m in members}
    got = {tuple(r) for r in jobs.key_collisions_ci(spark, sf001).collect()}
    assert got == want and got


MONTHS = {m: i for i, m in enumerate(
    ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"], start=1)}


def _parse(text):
    """The accepted date forms, written out with the standard library."""
    s = re.sub(r" \d{2}:\d{2}:\d{2}$", "", text.strip())
    try:
        if re.fullmatch(r"\d{4}-\d{2}-\d{2}", s):
            return dt.date(int(s[:4]), int(s[5:7]), int(s[8:]))
        if re.fullmatch(r"\d{1,2}/\d{1,2}/\d{4}", s):
            m, d, y = s.split("/")
            return dt.date(int(y), int(m), int(d))
        if re.fullmatch(r"\d{1,2} [A-Za-z]{3} \d{4}", s):
            d, mon, y = s.split(" ")
            return dt.date(int(y), MONTHS[mon.lower()], int(d)) if mon.lower() in MONTHS else None
    except ValueError:
        return None
    return None


def test_mixed_dates_match_python(spark, data_dir):
    for folder in (os.path.join(data_dir, "sf0.01"), os.path.join(data_dir, "odd")):
        rows = jobs.parse_mixed_dates(spark, folder).collect()
        assert rows
        assert {r.raw: r.parsed for r in rows} == {r.raw: _parse(r.raw) for r in rows}


NUMBER_RE = re.compile(r"^[+-]?\d+(\.\d+)?([eE][+-]?\d+)?$")
# Column types checked by validate_source: (precision, scale) for decimals, "int" for INT.
NUMBER_TYPES = {
    ("loan_rows", "term"): "int", ("loan_rows", "interest_rate"): (5, 2),
    ("loan_rows", "loan_amount"): (25, 2), ("loan_rows", "downpayment"): (25, 2),
    ("schedule_rows", "expected_payment_amount"): (15, 2), ("payment_rows", "date_paid"): (15, 4),
}
DATE_COLUMNS = {("loan_rows", "date_of_release"), ("loan_rows", "maturity_date"),
                ("schedule_rows", "expected_payment_date"), ("payment_rows", "amount_paid")}


def _number_ok(text, spec):
    from decimal import ROUND_HALF_UP, Decimal

    s = text.strip()
    if not NUMBER_RE.match(s):
        return False
    d = Decimal(s)
    if spec == "int":
        v = d.quantize(Decimal(1), rounding=ROUND_HALF_UP)
        return -2**31 <= v <= 2**31 - 1
    p, sc = spec
    v = d.quantize(Decimal(1).scaleb(-sc), rounding=ROUND_HALF_UP)
    return abs(v) < Decimal(10) ** (p - sc)


def _invalid(table, column, text):
    if text is None:
        return False
    if (table, column) in DATE_COLUMNS:
        return _parse(text) is None
    if (table, column) in NUMBER_TYPES:
        return not _number_ok(text, NUMBER_TYPES[(table, column)])
    if (table, column) == ("borrower_rows", "created_at"):
        try:
            return not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", text) or \
                dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S") is None
        except ValueError:
            return True
    return False


def test_validate_source_matches_python(spark, data_dir):
    for folder in (os.path.join(data_dir, "sf0.01"), os.path.join(data_dir, "odd")):
        t = Tables(spark, folder)
        want = {}
        for table in ("borrower_rows", "loan_rows", "schedule_rows", "payment_rows"):
            df = t.read(table)
            cols = [c for c in df.columns if c not in ("source_path", "line_no")]
            rows = df.select(*cols).collect()
            for c in cols:
                values = [r[c] for r in rows]
                want[(table, c)] = (len(values), sum(v is None for v in values),
                                    sum(_invalid(table, c, v) for v in values))
        got = {(r.table_name, r.column_name): (r.n_rows, r.n_missing, r.n_invalid)
               for r in jobs.validate_source(spark, folder).collect()}
        assert got == want


def _fits(kind, text):
    s = text.strip()
    if kind == "int":
        return bool(re.fullmatch(r"[+-]?\d+", s)) and -2**31 <= int(s) <= 2**31 - 1
    if kind == "decimal":
        return bool(NUMBER_RE.match(s))
    return _parse(text) is not None


def test_infer_source_types_matches_python(spark, data_dir):
    for folder in (os.path.join(data_dir, "sf0.01"), os.path.join(data_dir, "odd")):
        t = Tables(spark, folder)
        want = {}
        for table in ("borrower_rows", "loan_rows", "schedule_rows", "payment_rows"):
            df = t.read(table)
            cols = [c for c in df.columns if c not in ("source_path", "line_no")]
            rows = df.select(*cols).collect()
            for c in cols:
                values = [r[c] for r in rows if r[c] is not None]
                kind = next((k for k in ("int", "decimal", "date") if values and all(_fits(k, v) for v in values)),
                            "string")
                want[(table, c)] = (len(values), kind)
        got = {(r.table_name, r.column_name): (r.n_values, r.inferred_type)
               for r in jobs.infer_source_types(spark, folder).collect()}
        assert got == want


def _promoted(exports):
    """Header promotion written out: Sheet1, first 1000 rows, 26 columns, leftmost name wins."""
    out = {}
    for r in exports:
        if r["range"].split("!")[0] != "Sheet1" or r["values"] is None:
            continue
        rows = [cells[:26] for cells in r["values"][:1000]]
        if not rows:
            continue
        header = rows[0]
        for i, cells in enumerate(rows[1:], start=2):
            record = {}
            for j, name in enumerate(header):
                if name is None or name in record:
                    continue
                v = cells[j] if j < len(cells) else None
                record[name] = v if v != "" else None
            out[(r["path"], i)] = record
    return out


def test_promote_header_matches_python(spark, data_dir):
    for folder in (os.path.join(data_dir, "sf0.01"), os.path.join(data_dir, "odd")):
        exports = Tables(spark, folder).sheet_exports.collect()
        got = {(r.path, r.position): dict(r.record) for r in jobs.promote_header(spark, folder).collect()}
        assert got == _promoted(exports) and got


def test_first_wins_matches_python(spark, sf001):
    from parlake.operators.load import batch_keys
    from parlake.sources.batch import Batch, classified_sources

    _, rows = classified_sources(Batch.from_folder(spark, sf001))
    keyed = batch_keys(rows).collect()
    want = {}
    for r in sorted(keyed, key=lambda r: (r.load_seq, r.source_path, r.position)):
        if r.record_key is None:
            continue
        k = (r.target_table, r.record_key)
        if k not in want:
            want[k] = [r.source_path, r.position, 0]
        want[k][2] += 1
    got = {(r.target_table, r.record_key): [r.source_path, r.position, r.n_rows]
           for r in jobs.dedupe_first_wins(spark, sf001).collect()}
    assert got == want and got
