"""Bucket history, cure rates and the log of rejects."""

import datetime as dt
from collections import Counter, defaultdict

from parlake import jobs
from parlake.plans import reports


def test_history_adds_up_to_the_monthly_buckets(spark, sf0001, tmp_path):
    out = str(tmp_path / "history")
    jobs.loan_bucket_history(spark, sf0001, out=out)
    rows = jobs.loan_bucket_history(spark, sf0001, out=out).collect()  # stored twice
    assert len({(r.month, r.loan_id) for r in rows}) == len(rows)
    loans, arrears = Counter(), defaultdict(int)
    for r in rows:
        loans[r.month, r.bucket] += 1
        arrears[r.month, r.bucket] += r.arrears
    for r in jobs.par_buckets_monthly(spark, sf0001).collect():
        assert (loans[r.month, r.bucket], arrears[r.month, r.bucket]) == (r.n_loans, r.arrears)


def test_cure_rates_add_up_to_the_roll_rates(spark, sf0001):
    cured = Counter()
    for r in jobs.cure_rates(spark, sf0001).collect():
        assert r.rate == r.n_cured / r.n_loans
        cured[r.month, r.bucket] += r.n_cured
    moves = {(r.month, r.from_bucket): r.n_loans for r in jobs.roll_rates(spark, sf0001).collect() if r.to_bucket == "current"}
    assert {k: n for k, n in cured.items() if n} == moves


def test_rejects_by_source(spark):
    """Runs and sources made up for the test."""
    first, second = dt.datetime(2025, 1, 4), dt.datetime(2025, 1, 11)
    sources = spark.createDataFrame(
        [(first, "a", 10), (second, "a", 30), (first, "b", 0), (first, "c", 5), (second, "c", 5)],
        "load_ts timestamp, source_path string, n_read long")
    rejects = spark.createDataFrame(
        [(first, "a", "orphan"), (first, "a", "orphan"), (second, "a", "orphan"), (second, "a", "missing_key"),
         (first, "b", "orphan"), (first, "c", "orphan"), (first, "A", "orphan")],
        "load_ts timestamp, source_path string, reason string")
    got = {tuple(r) for r in reports.rejects_by_source(sources, rejects).collect()}
    assert got == {
        ("a", "orphan", 2, 3, 3 / 40, 1, 1 / 30), ("a", "missing_key", 1, 1, 1 / 40, 1, 1 / 30),
        ("b", "orphan", 1, 1, None, 1, None), ("c", "orphan", 1, 1, 0.1, 0, 0.0),
        ("A", "orphan", 1, 1, None, None, None),
    }
