"""Results do not depend on how many shuffle partitions the session uses."""

import pytest

from parlake import jobs

QUERIES = ["par_report", "par_days_fifo", "overdue_loans", "roll_rates", "dedupe_first_wins"]


@pytest.mark.parametrize("name", QUERIES)
def test_same_result_with_other_partition_counts(spark, sf0001, name):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted((tuple(r) for r in getattr(jobs, name)(spark, sf0001).collect()), key=repr))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
