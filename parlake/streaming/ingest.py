"""Loading a landing batch as a stream of arriving sources.

Manifest rows arrive as files in a folder, in load order; each trigger loads the
sources that have arrived with :class:`parlake.operators.load.LoadRun` in source
order, on the warehouse as the previous trigger left it. The result equals loading
the sources one at a time: a child whose parent arrives in a later source is an
orphan, and a key seen in an earlier source is already loaded.

Exactly once: the stream's checkpoint records which manifest files are done, and a
trigger that is re-executed after a stop reuses its load run (same folder, frozen
decisions, appends that skip stored keys), so rows are neither lost nor repeated.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parlake.operators.load import DEFAULT_LOAD_TS, LoadRun, Warehouse
from parlake.sources.batch import Batch

MANIFEST_SCHEMA = "path string, mime_type string, target_table string, load_seq int"


def manifest_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """Manifest rows arriving as Parquet files in ``folder``, oldest first.

    By default a trigger takes every file that has arrived; the load keeps source
    order inside a trigger, so the result does not depend on how files are grouped.
    """
    reader = spark.readStream.schema(MANIFEST_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def ingest_landing(
    manifest: DataFrame,
    batch: Batch,
    warehouse: Warehouse,
    outcomes: str,
    checkpoint: str,
    load_ts: dt.datetime = DEFAULT_LOAD_TS,
) -> StreamingQuery:
    """Start the stream; per-trigger outcome counts go to ``outcomes``/epoch=N."""

    def load(sources: DataFrame, epoch: int) -> None:
        arrived = sources.select("path", "mime_type", "target_table", "load_seq")
        part = Batch(
            manifest=arrived,
            staged=batch.staged,
            landed_files=batch.landed_files,
            sheet_exports=batch.sheet_exports,
            tab=batch.tab,
            max_rows=batch.max_rows,
            max_cols=batch.max_cols,
        )
        # The stream's own id outlives restarts and differs between streams.
        stream = sources.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        run = LoadRun(part, warehouse, load_ts, run_name=f"stream-{stream}-{epoch}", reuse_committed=True,
                      sources_in_sequence=True)
        counts = run.run()
        counts.write.mode("overwrite").parquet(os.path.join(outcomes, f"epoch={epoch}"))

    return (
        manifest.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(load)
        .trigger(availableNow=True)
        .start()
    )


def ingest_outcomes(spark: SparkSession, outcomes: str) -> DataFrame:
    """Outcome counts over every trigger so far."""
    return spark.read.parquet(outcomes).groupBy("target_table", "outcome").agg(
        F.sum("n_rows").cast("bigint").alias("n_rows")
    )
