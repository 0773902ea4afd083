"""CSV files cut into blocks read like whole ones. All contents are made up for the tests."""

import random

import pytest

from parlake.sources.landed import csv_records, decode_csv

FILES = "path string, length long, content binary"


def generated(seed):
    """Text of the characters that matter to a CSV reader, stray and unclosed quotes included."""
    choose = random.Random(seed)
    pieces = ["a", "bc", ",", ",", "\n", "\n", "\r\n", '"', '"', '""', '"x,\ny"', "\r", "é"]
    return "".join(choose.choices(pieces, k=choose.randrange(1, 120))).encode()


@pytest.mark.parametrize("block", [1, 7, 40])
def test_blocks_give_the_records_of_the_whole_file(spark, block):
    contents = [generated(seed) for seed in range(150)] + [
        "\ufeffid,name\n1,A\n".encode(), b'a,"never\nclosed\nfield', b"no end", b"\n\n\n", b"", b'"all\none\nrecord\n"\n', b'a,b\n"c\n"x"\nd\n']
    files = spark.createDataFrame([(f"f{i}", len(c), c) for i, c in enumerate(contents)], FILES)
    rows = decode_csv(files, block).collect()
    got = {}
    for r in rows:
        got.setdefault(r.path, {})[r.position] = r.cells
    assert len(rows) == sum(map(len, got.values()))
    for i, content in enumerate(contents):
        assert got.get(f"f{i}", {}) == dict(enumerate(csv_records(content), 1)), content


def test_one_large_file_is_read_by_many_tasks(spark):
    # Spark would give blocks as small as these to one task.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    content = b"".join(b'%d,"line\n%d"\n' % (i, i) for i in range(20_000))
    rows = decode_csv(spark.createDataFrame([("f", len(content), content)], FILES), 20_000)
    assert rows.where("cells[0] = cast(position - 1 as string) and cells[1] = concat('line\n', cells[0])").count() == rows.count() == 20_000
    assert len({r[0] for r in rows.selectExpr("spark_partition_id()").distinct().collect()}) > 2
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
