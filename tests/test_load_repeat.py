"""Loads that follow other loads on the same warehouse, and months written again."""

import datetime as dt

from parlake.operators.load import LoadRun, Warehouse
from parlake.streaming.ingest import ingest_landing, manifest_stream
from tests.test_load import TS, make_batch


def borrower_ids(warehouse):
    return sorted(r.borrower_id for r in warehouse.read("borrower_table").collect())


def later_batch(spark):
    """The same sources with one new, made-up borrower."""
    batch = make_batch(spark)
    batch.manifest = batch.manifest.where("path = 'b.csv'")
    batch.staged["borrower_table"] = spark.createDataFrame(
        [("b.csv", 2, "B5", "S", "Q", "2", None)], batch.staged["borrower_table"].schema)
    return batch


def test_second_stream_loads_its_sources(spark, tmp_path):
    """Each stream starts counting its triggers at 0; neither takes the other's for its own."""
    warehouse = Warehouse(spark, str(tmp_path / "wh"))
    for name, batch in (("first", later_batch(spark)), ("second", make_batch(spark))):
        arrived = str(tmp_path / name / "manifest")
        batch.manifest.where("path = 'b.csv'").coalesce(1).write.parquet(arrived)
        ingest_landing(manifest_stream(spark, arrived), batch, warehouse, str(tmp_path / name / "outcomes"),
                       str(tmp_path / name / "checkpoint"), TS).awaitTermination()
    assert borrower_ids(warehouse) == ["B1", "B5", "B9", "b1"]


def test_new_batch_with_an_old_load_time_loads(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "wh"))
    first = make_batch(spark)
    first.manifest = first.manifest.where("path = 'b.csv'")
    LoadRun(first, warehouse, TS).run()
    LoadRun(later_batch(spark), warehouse, TS).run()
    assert borrower_ids(warehouse) == ["B1", "B5", "B9", "b1"]
