"""Taking a load back, and what a load changes in arrears, on made-up batches."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from parlake import jobs
from parlake.model import BORROWER, LOAN, PAYMENT, SCHEDULE, WAREHOUSE
from parlake.operators import load
from parlake.operators.load import LoadRun, Warehouse, undo_run
from parlake.plans.changes import arrears_after_load
from tests.test_load import TS, make_batch


def contents(warehouse):
    return {t.name: sorted(map(repr, warehouse.read(t.name).collect())) for t in WAREHOUSE}


@pytest.fixture
def stored(spark, tmp_path):
    """A warehouse with one loan in arrears; its borrower has the load time of the coming run."""
    wh = Warehouse(spark, str(tmp_path / "wh"))
    day, money = dt.date(2022, 1, 1), Decimal("300.00")
    wh.append("borrower_table", spark.createDataFrame([("B9", "S", "Z", "1", TS)], BORROWER.schema))
    wh.append("loan_table", spark.createDataFrame(
        [("L8", "B9", day, 12, None, money, None, None, None, TS), ("L7", "B9", day, 12, None, money, None, None, None, TS)], LOAN.schema))
    wh.append("payment_schedule", spark.createDataFrame(
        [("S0", "L8", day, money, TS), ("S7", "L7", day, money, TS)], SCHEDULE.schema))
    wh.append("loan_payment", spark.createDataFrame([("L8", "P0", Decimal("100.0000"), day, TS)], PAYMENT.schema))
    return wh


def test_undo_leaves_the_tables_as_before_and_the_batch_loads_again(spark, stored):
    before = contents(stored)
    run = LoadRun(make_batch(spark), stored, TS)
    first = sorted(map(tuple, run.run().collect()))
    loaded = contents(stored)
    assert loaded != before
    removed = {r.table_name: r.n_removed for r in undo_run(stored, run.name).collect()}
    assert removed == {t: n for t, _, n in ((t, o, n) for t, o, n in first if o == "loaded")}
    assert contents(stored) == before
    assert {r.n_removed for r in undo_run(stored, run.name).collect()} == {0}
    again = LoadRun(make_batch(spark), stored, TS)
    assert sorted(map(tuple, again.run().collect())) == first and contents(stored) == loaded
    undo_run(stored, again.name)
    assert contents(stored) == before


def test_load_and_undo_stopped_between_files(spark, stored, monkeypatch):
    """Files move one at a time; a run or an undo that stops after any of them goes on from there."""
    before, real, moves = contents(stored), load.move_file, []

    def stop_after(n):
        moves.clear()

        def move(*args):
            if len(moves) == n:
                raise KeyboardInterrupt
            moves.append(args)
            real(*args)
        monkeypatch.setattr(load, "move_file", move)

    batch = make_batch(spark)
    stop_after(3)
    with pytest.raises(KeyboardInterrupt):
        LoadRun(batch, stored, TS).run()
    monkeypatch.setattr(load, "move_file", real)
    run = LoadRun(batch, stored, TS)
    run.run()
    keys = [r.borrower_id for r in stored.read("borrower_table").collect()]
    assert sorted(keys) == ["B1", "B9", "b1"]
    loaded = contents(stored)

    stop_after(1)
    with pytest.raises(KeyboardInterrupt):
        undo_run(stored, run.name)
    monkeypatch.setattr(load, "move_file", real)
    # The next load of the batch finishes the undo before it starts.
    again = LoadRun(batch, stored, TS)
    assert contents(stored) == before
    again.run()
    assert contents(stored) == loaded


def test_unknown_run(stored):
    with pytest.raises(ValueError):
        undo_run(stored, "run-of-another-day")


def test_arrears_changed_by_a_load(spark, stored):
    """The batch brings a payment of 5000 for L8 and no rows for L7; a second load changes nothing."""
    run = LoadRun(make_batch(spark), stored, TS)
    run.run()
    got = [tuple(r) for r in arrears_after_load(run, "2022-03-01").collect()]
    assert got == [("L8", Decimal("200.0000"), Decimal("0.0000"), 59, 0)]
    again = LoadRun(make_batch(spark), stored, TS)
    again.run()
    assert arrears_after_load(again, "2022-03-01").collect() == []


def test_jobs_keep_their_laws(spark, sf0001):
    rows = jobs.undo_load(spark, sf0001).collect()
    assert {r.table_name for r in rows} == {t.name for t in WAREHOUSE}
    assert all(r.n_removed == r.n_loaded > 0 and r.n_after == r.n_before for r in rows)
    total = lambda wh: sum(r.arrears for r in jobs.arrears.overdue_loans(wh.read("payment_schedule"), wh.read("loan_payment"), "2025-06-30").collect())
    loaded = jobs._real_run(spark, sf0001).warehouse
    change = total(loaded) - total(Warehouse(spark, os.path.join(loaded.root, "none"), base=sf0001))
    rows = jobs.arrears_after_load(spark, sf0001).collect()
    assert rows and sum(r.arrears_after - r.arrears_before for r in rows) == change
