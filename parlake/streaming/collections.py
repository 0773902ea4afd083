"""Running payment measures kept up to date as payments reach the warehouse.

Each job reads loan payments as a stream (a folder that receives new Parquet files,
in load order) and keeps its result in a folder. State lives in the stream's
checkpoint, so a stopped job resumes where it left off without counting a file
twice. Late rows, loaded months after the day they were paid, still update their
own day or loan: the state is keyed by day or by loan, both of which stay bounded
(calendar days, loans), so no watermark has to drop them.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parlake.model import PAYMENT
from parlake.plans import ledger
from parlake.plans.ledger import DEFAULT_AS_OF, PAID, due_days, tasks_for


def payment_stream(spark: SparkSession, folder: str, files_per_trigger: int = 1) -> DataFrame:
    """Loan payments arriving as Parquet files in ``folder``, oldest file first."""
    return (
        spark.readStream.schema(PAYMENT.schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(folder)
    )


def _overwrite_sink(out: str):
    def write(batch: DataFrame, _epoch: int) -> None:
        batch.write.mode("overwrite").parquet(out)
    return write


def daily_collections(payments: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Start the job keeping per-day payment counts and totals in ``out``.

    The aggregation runs in complete mode: every trigger rewrites the full table of
    days, whose size is bounded by the calendar, not by the number of payments.
    """
    agg = payments.where(F.col("date_paid").isNotNull()).groupBy(F.col("date_paid").alias("day")).agg(
        F.count(F.lit(1)).alias("n_payments"),
        F.sum("amount_paid").cast(PAID).alias("total_paid"),
    )
    return (
        agg.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_overwrite_sink(out))
        .trigger(availableNow=True)
        .start()
    )


def late_payments(payments: DataFrame, out: str, checkpoint: str, n: int = 30) -> StreamingQuery:
    """Start the job appending payments loaded more than ``n`` days after they were made.

    The file sink commits each trigger once through the checkpoint, so a restart
    never emits a payment twice.
    """
    lag = F.datediff(F.to_date("created_at"), F.col("date_paid"))
    late = payments.where(F.col("date_paid").isNotNull() & (lag > n)).select(
        "payment_id", "loan_id", "date_paid", "created_at", lag.alias("lag_days")
    )
    return (
        late.writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(out)
    )


def stored_due_days(schedule: DataFrame, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Store each loan's due days (:func:`parlake.plans.ledger.due_days`) in ``folder``, in buckets by loan.

    A join by loan then reads each bucket in place and shuffles only the other side. Spark keeps
    buckets for tables of its catalog only, so the folder becomes one, under a name of its own.
    """
    spark, name = schedule.sparkSession, f"due_days_{uuid.uuid4().hex}"
    n = tasks_for(spark, schedule.count())
    due_days(schedule, as_of).repartition(n, "loan_id").write.bucketBy(n, "loan_id").sortBy("loan_id").option("path", folder).saveAsTable(name)
    return spark.table(name)


def _arrears(due: DataFrame, paid: DataFrame | None, as_of) -> DataFrame:
    """Arrears at ``as_of`` of the loans in ``paid`` (of all loans, as if unpaid, without it); 0 for loans not in arrears."""
    return ledger.arrears_of(due.withColumn("paid_total", F.lit(0).cast(PAID)) if paid is None else due.join(paid, "loan_id"), as_of)


def arrears_by_loan(
    payments: DataFrame, due: DataFrame, out: str, checkpoint: str, as_of=DEFAULT_AS_OF
) -> StreamingQuery:
    """Start the job keeping every loan's arrears at ``as_of`` in ``out``; read them with :func:`latest_arrears`.

    State is one running payment total per loan. Each trigger joins the totals that changed to the
    fixed due days (pass :func:`stored_due_days`, so that no trigger shuffles them) and writes just those loans, to a folder of
    its own. A trigger that is repeated after a stop writes the same folder again, so nothing counts
    twice. Loans that have not paid stand in the folder of trigger -1.
    """
    paid = ledger.paid_totals(payments, as_of)

    def write(changed: DataFrame | None, trigger: int) -> None:
        _arrears(due, changed, as_of).write.mode("overwrite").parquet(os.path.join(out, f"trigger={trigger}"))

    write(None, -1)
    return (
        paid.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )


def latest_arrears(spark: SparkSession, out: str) -> DataFrame:
    """The loans in arrears: for each loan what the last trigger that changed it wrote."""
    written = spark.read.parquet(out)
    latest = written.groupBy("loan_id").agg(F.max_by(F.struct("arrears", "days_past_due"), "trigger").alias("now"))
    return latest.where(F.col("now.arrears") > 0).select("loan_id", "now.*")
