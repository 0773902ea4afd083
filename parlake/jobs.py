"""Runnable jobs: each takes a session and a folder of tables and returns a DataFrame.

The folder holds one ``<table>.parquet`` per table (the four warehouse tables and,
for load jobs, the landing batch). Parameters default to the values analysts use;
pass others through the plan functions directly.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from parlake.model import Tables
from parlake.plans import allocation, arrears, changes, monthly, par, reports, risk
from parlake.plans.ledger import DEFAULT_AS_OF


def _t(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)


# The PAR query as written ---------------------------------------------------------

def loan_details(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return par.loan_details(t.loan_table, t.payment_schedule, t.loan_payment)


def par_report(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return par.par_report(t.loan_table, t.payment_schedule, t.loan_payment)


# Arrears under first-in first-out settlement --------------------------------------

def par_days_fifo(spark, folder, as_of=DEFAULT_AS_OF):
    t = _t(spark, folder)
    return arrears.par_days_fifo(t.payment_schedule, t.loan_payment, as_of)


def payment_allocation(spark, folder, as_of=DEFAULT_AS_OF):
    t = _t(spark, folder)
    return allocation.payment_allocation(t.payment_schedule, t.loan_payment, as_of)


def overdue_loans(spark, folder, as_of=DEFAULT_AS_OF):
    t = _t(spark, folder)
    return arrears.overdue_loans(t.payment_schedule, t.loan_payment, as_of)


def amount_at_risk_daily(spark, folder, as_of=DEFAULT_AS_OF):
    t = _t(spark, folder)
    return arrears.amount_at_risk_daily(t.payment_schedule, t.loan_payment, as_of)


def amount_at_risk_daily_by_borrower(spark, folder, as_of=DEFAULT_AS_OF):
    t = _t(spark, folder)
    return arrears.amount_at_risk_daily_by_borrower(t.loan_table, t.payment_schedule, t.loan_payment, as_of)


def portfolio_at_risk(spark, folder, as_of=DEFAULT_AS_OF):
    t = _t(spark, folder)
    return arrears.portfolio_at_risk(t.payment_schedule, t.loan_payment, as_of)


def portfolio_at_risk_by_state(spark, folder, as_of=DEFAULT_AS_OF):
    t = _t(spark, folder)
    return arrears.portfolio_at_risk_by_state(
        t.borrower_table, t.loan_table, t.payment_schedule, t.loan_payment, as_of
    )


def loan_balance_as_of(spark, folder, as_of=DEFAULT_AS_OF):
    t = _t(spark, folder)
    return arrears.loan_balance_as_of(t.loan_table, t.payment_schedule, t.loan_payment, as_of)


def loans_paid_in_full(spark, folder, as_of=DEFAULT_AS_OF):
    t = _t(spark, folder)
    return arrears.loans_paid_in_full(t.payment_schedule, t.loan_payment, as_of)


def loans_never_paid(spark, folder, as_of=DEFAULT_AS_OF):
    t = _t(spark, folder)
    return arrears.loans_never_paid(t.loan_table, t.payment_schedule, t.loan_payment, as_of)


def overpaid_loans(spark, folder, as_of=DEFAULT_AS_OF):
    t = _t(spark, folder)
    return arrears.overpaid_loans(t.payment_schedule, t.loan_payment, as_of)


def payment_gaps(spark, folder, as_of=DEFAULT_AS_OF, n=60):
    t = _t(spark, folder)
    return arrears.payment_gaps(t.payment_schedule, t.loan_payment, as_of, n)


def borrower_exposure(spark, folder, as_of=DEFAULT_AS_OF):
    t = _t(spark, folder)
    return arrears.borrower_exposure(t.borrower_table, t.loan_table, t.payment_schedule, t.loan_payment, as_of)


def maturity_profile(spark, folder, as_of=DEFAULT_AS_OF):
    t = _t(spark, folder)
    return arrears.maturity_profile(t.loan_table, t.payment_schedule, t.loan_payment, as_of)


def expected_collections(spark, folder, as_of=DEFAULT_AS_OF):
    t = _t(spark, folder)
    return arrears.expected_collections(t.payment_schedule, t.loan_payment, as_of)


def payment_behavior(spark, folder, as_of=DEFAULT_AS_OF):
    t = _t(spark, folder)
    return arrears.payment_behavior(t.loan_table, t.payment_schedule, t.loan_payment, as_of)


def dpd_quantiles_approx(spark, folder, as_of=DEFAULT_AS_OF):
    t = _t(spark, folder)
    return arrears.dpd_quantiles_approx(t.borrower_table, t.loan_table, t.payment_schedule, t.loan_payment, as_of)


def arrears_risk_scores(spark, folder, as_of="2025-02-28"):
    t = _t(spark, folder)
    return risk.arrears_risk_scores(t.payment_schedule, t.loan_payment, as_of)


# Month-end views --------------------------------------------------------------------

def monthly_overdue(spark, folder, as_of=DEFAULT_AS_OF):
    t = _t(spark, folder)
    return monthly.monthly_overdue(t.payment_schedule, t.loan_payment, as_of)


def monthly_overdue_by_state(spark, folder, as_of=DEFAULT_AS_OF):
    t = _t(spark, folder)
    return monthly.monthly_overdue_by_state(
        t.borrower_table, t.loan_table, t.payment_schedule, t.loan_payment, as_of
    )


def par_buckets_monthly(spark, folder, as_of=DEFAULT_AS_OF):
    t = _t(spark, folder)
    return monthly.par_buckets_monthly(t.payment_schedule, t.loan_payment, as_of)


def roll_rates(spark, folder, as_of=DEFAULT_AS_OF):
    t = _t(spark, folder)
    return monthly.roll_rates(t.payment_schedule, t.loan_payment, as_of)


def loan_bucket_history(spark, folder, as_of=DEFAULT_AS_OF, out=None):
    """Store the history below ``out`` (by default a new folder) and return the stored table."""
    t = _t(spark, folder)
    history = monthly.loan_bucket_history(t.payment_schedule, t.loan_payment, as_of)
    return sinks.store_by_month(history, out or scratch_path(spark, "loan_bucket_history"))


def cure_rates(spark, folder, as_of=DEFAULT_AS_OF):
    t = _t(spark, folder)
    return monthly.cure_rates(t.borrower_table, t.loan_table, t.payment_schedule, t.loan_payment, as_of)


def vintage_delinquency(spark, folder, as_of=DEFAULT_AS_OF):
    t = _t(spark, folder)
    return monthly.vintage_delinquency(t.loan_table, t.payment_schedule, t.loan_payment, as_of)


def collection_efficiency_monthly(spark, folder, as_of=DEFAULT_AS_OF):
    t = _t(spark, folder)
    return monthly.collection_efficiency_monthly(t.payment_schedule, t.loan_payment, as_of)


def planned_vs_actual(spark, folder, as_of=DEFAULT_AS_OF):
    t = _t(spark, folder)
    return monthly.planned_vs_actual(t.payment_schedule, t.loan_payment, as_of)


def monthly_payments(spark, folder):
    return monthly.monthly_payments(_t(spark, folder).loan_payment)


def monthly_disbursements(spark, folder):
    return monthly.monthly_disbursements(_t(spark, folder).loan_table)


def active_borrowers_approx(spark, folder):
    t = _t(spark, folder)
    return monthly.active_borrowers_approx(t.loan_table, t.loan_payment)


# Reports and data quality -----------------------------------------------------------

def top_paying_borrowers(spark, folder, k=10):
    t = _t(spark, folder)
    return reports.top_paying_borrowers(t.loan_table, t.loan_payment, k)


def loans_nearing_maturity(spark, folder, as_of=DEFAULT_AS_OF, n=30):
    return reports.loans_nearing_maturity(_t(spark, folder).loan_table, as_of, n)


def loans_by_geography(spark, folder):
    t = _t(spark, folder)
    return reports.loans_by_geography(t.borrower_table, t.loan_table)


def payments_drilldown(spark, folder):
    t = _t(spark, folder)
    return reports.payments_drilldown(t.borrower_table, t.loan_table, t.loan_payment)


def rejects_by_source(spark, folder):
    t = _t(spark, folder)
    return reports.rejects_by_source(t.run_sources, t.run_rejects)


def loans_without_schedule(spark, folder):
    t = _t(spark, folder)
    return reports.loans_without_schedule(t.loan_table, t.payment_schedule, t.loan_payment)


def schedule_vs_loan_terms(spark, folder):
    t = _t(spark, folder)
    return reports.schedule_vs_loan_terms(t.loan_table, t.payment_schedule)


def duplicate_payment_suspects(spark, folder):
    return reports.duplicate_payment_suspects(_t(spark, folder).loan_payment)


def payments_before_release(spark, folder):
    t = _t(spark, folder)
    return reports.payments_before_release(t.loan_table, t.loan_payment)


def borrowers_without_loans(spark, folder):
    t = _t(spark, folder)
    return reports.borrowers_without_loans(t.borrower_table, t.loan_table)


def key_collisions_ci(spark, folder):
    t = _t(spark, folder)
    return reports.key_collisions_ci(t.borrower_table, t.loan_table, t.payment_schedule, t.loan_payment)


def audit_warehouse(spark, folder):
    t = _t(spark, folder)
    return reports.audit_warehouse(t.borrower_table, t.loan_table, t.payment_schedule, t.loan_payment)


# Landing batch: sources, binding, conforming ------------------------------------------

from parlake.functions.conform import MODES
from parlake.operators import load as loading
from parlake.operators import sinks, validate
from parlake.operators.bind import bind_by_name as _bind_by_name
from parlake.operators.bind import bind_by_position as _bind_by_position
from parlake.session import checkpoint_root, cut_lineage, scratch_path
from parlake.sources import batch as batches
from parlake.sources import landed, sheets
from pyspark.sql import functions as F


def _batch(spark, folder) -> batches.Batch:
    return batches.Batch.from_folder(spark, folder)


def _staged(spark, folder):
    t = _t(spark, folder)
    return {target: t.read(name) for target, (name, _) in batches.STAGED.items()}


def _stored(spark, folder):
    t = _t(spark, folder)
    return {name: t.read(name) for name in ("borrower_table", "loan_table", "payment_schedule", "loan_payment")}


def _loaded_rows(spark, folder):
    """Data rows of the loading sources, computed once (lineage cut by a checkpoint)."""
    checkpoint_root(spark)
    return batches.classified_sources(_batch(spark, folder))[1].checkpoint()


def scan_sheet_grid(spark, folder):
    return sheets.scan_sheet_grid(_t(spark, folder).sheet_exports)


def select_sheet_range(spark, folder, tab=sheets.DEFAULT_TAB, max_rows=sheets.DEFAULT_MAX_ROWS,
                       max_cols=sheets.DEFAULT_MAX_COLS):
    return sheets.select_sheet_range(_t(spark, folder).sheet_exports, tab, max_rows, max_cols)


def promote_header(spark, folder):
    return sheets.promote_header(select_sheet_range(spark, folder))


def _landed_of(spark, folder, mime):
    t = _t(spark, folder)
    paths = t.source_manifest.where(F.col("mime_type") == mime).select("path")
    return t.landed_files.join(paths, "path", "left_semi")


def scan_csv(spark, folder):
    rows = landed.decode_csv(_landed_of(spark, folder, batches.CSV_MIME))
    return rows.where(F.col("error").isNull()).select("path", "position", "cells")


def scan_xlsx(spark, folder):
    rows = landed.decode_xlsx(_landed_of(spark, folder, batches.XLSX_MIME))
    return rows.where(F.col("error").isNull()).select("path", "position", "cells")


def dispatch_by_mime(spark, folder):
    return batches.dispatch_by_mime(_t(spark, folder).source_manifest)


def route_to_table(spark, folder):
    return batches.route_to_table(_t(spark, folder).source_manifest)


def source_status(spark, folder):
    return batches.source_status(_batch(spark, folder))


def preview_rows(spark, folder, n=5):
    return batches.preview_rows(_batch(spark, folder), n)


def bind_by_position(spark, folder):
    return _bind_by_position(_loaded_rows(spark, folder))


def bind_by_name(spark, folder):
    return _bind_by_name(_loaded_rows(spark, folder))


def parse_mixed_dates(spark, folder):
    return validate.parse_mixed_dates(_staged(spark, folder))


def conform_types(spark, folder, mode="null"):
    if mode not in MODES:
        raise ValueError(mode)
    return validate.conform_types(_loaded_rows(spark, folder), loading.DEFAULT_LOAD_TS, mode)


def coerce_date_columns(spark, folder):
    return validate.coerce_date_columns(_loaded_rows(spark, folder), loading.DEFAULT_LOAD_TS)


def validate_source(spark, folder):
    return validate.validate_source(_staged(spark, folder))


def infer_source_types(spark, folder):
    return validate.infer_source_types(_staged(spark, folder))


# Keyed load ---------------------------------------------------------------------------

def create_warehouse(spark, folder, database=None, location=None):
    """Create the catalog tables, bring the folder's rows in, and describe the columns.

    Names and places not given are new ones. Tables that exist already, and their rows, stay.
    """
    location = location or scratch_path(spark, "lending")
    database = database or os.path.basename(location).replace("-", "_")
    loading.create_warehouse(spark, database, location)
    loading.fill_new_tables(spark, database, _stored(spark, folder))
    loading.create_warehouse(spark, database, location)
    return loading.describe_warehouse(spark, database)


def _dry_run(spark, folder):
    return loading.LoadRun(_batch(spark, folder), None, dry=True, stored=_stored(spark, folder))


def _real_run(spark, folder, load_ts=loading.DEFAULT_LOAD_TS, only=None, batch=None):
    """A load into a fresh warehouse that extends the folder's tables as a snapshot."""
    wh = loading.Warehouse(spark, scratch_path(spark, "warehouse"), base=folder)
    run = loading.LoadRun(batch or _batch(spark, folder), wh, load_ts, only=only)
    run.run()
    return run


def dedupe_first_wins(spark, folder):
    return loading.dedupe_first_wins(_loaded_rows(spark, folder))


def enforce_foreign_keys(spark, folder):
    return loading.enforce_foreign_keys(_dry_run(spark, folder))


def skip_existing_keys(spark, folder):
    return loading.skip_existing_keys(_loaded_rows(spark, folder), _stored(spark, folder))


def resent_key_changes(spark, folder):
    return loading.resent_key_changes(_dry_run(spark, folder), _stored(spark, folder))


def load_warehouse(spark, folder, load_ts=loading.DEFAULT_LOAD_TS):
    return _real_run(spark, folder, load_ts).outcomes()


def undo_load(spark, folder, load_ts=loading.DEFAULT_LOAD_TS):
    """Load the batch, take the load back, and count each table's rows before, during and after."""
    wh = loading.Warehouse(spark, scratch_path(spark, "warehouse"), base=folder)
    # Counted now: the tables change below.
    before = cut_lineage(loading.table_counts(wh))
    run = loading.LoadRun(_batch(spark, folder), wh, load_ts)
    loaded = run.run().where(F.col("outcome") == "loaded").select(F.col("target_table").alias("table_name"), F.col("n_rows").alias("n_loaded"))
    removed = loading.undo_run(wh, run.name)
    return (
        before.withColumnRenamed("n_rows", "n_before").join(loaded, "table_name", "left").join(removed, "table_name")
        .join(loading.table_counts(wh).withColumnRenamed("n_rows", "n_after"), "table_name")
        .select("table_name", "n_before", F.coalesce("n_loaded", F.lit(0)).cast("bigint").alias("n_loaded"), "n_removed", "n_after"))


def arrears_after_load(spark, folder, load_ts=loading.DEFAULT_LOAD_TS, as_of="2025-06-30"):
    """Load the batch, then list the loans whose arrears it changed."""
    return changes.arrears_after_load(_real_run(spark, folder, load_ts), as_of)


def load_landing_folder(spark, folder, landing, load_ts=loading.DEFAULT_LOAD_TS):
    """Load the files below ``landing`` that the manifest lists; status and row counts per source."""
    run = _real_run(spark, folder, load_ts, batch=batches.Batch.from_files(_t(spark, folder).source_manifest, landing))
    counts = run.reconcile().select(F.col("source_path").alias("path"), "n_loaded", "n_rejected")
    return run.status().join(counts, "path", "left").select(
        "path", "target_table", "status", F.col("n_rows").cast("bigint").alias("n_read"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_loaded", "n_rejected")])


def load_borrowers(spark, folder):
    return _real_run(spark, folder, only="borrower_table").table_outcomes("borrower_table")


def load_loans(spark, folder):
    return _real_run(spark, folder, only="loan_table").table_outcomes("loan_table")


def load_schedule(spark, folder):
    return _real_run(spark, folder, only="payment_schedule").table_outcomes("payment_schedule")


def load_payments(spark, folder):
    return _real_run(spark, folder, only="loan_payment").table_outcomes("loan_payment")


def reject_report(spark, folder):
    return _dry_run(spark, folder).rejects()


def reconcile_load(spark, folder):
    return _dry_run(spark, folder).reconcile()


def write_jdbc(spark, folder, url=None):
    """Copy the warehouse tables into a database (an in-process one when no URL is given)."""
    import uuid
    url = url or f"jdbc:derby:memory:parlake_{uuid.uuid4().hex[:8]};create=true"
    return sinks.write_jdbc(_stored(spark, folder), url)


def partition_payments_by_month(spark, folder, out=None):
    return sinks.partition_payments_by_month(
        _t(spark, folder).loan_payment, out or scratch_path(spark, "payments_by_month")
    )
