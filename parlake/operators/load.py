"""The keyed, rerunnable load of a landing batch into the warehouse.

Each row of a loading source either loads or gets exactly one reason, the first that
applies, in this order: ``invalid_date`` (payments only), ``missing_key``,
``orphan`` (parent key set but unknown after this run's parent load),
``already_loaded`` (key stored before the run) and ``duplicate_in_batch`` (an
earlier row in source order, not rejected, has the same key). Tables load parents
first, so a loan may refer to a borrower loaded by the same run.

Every check is a set-wise join or aggregation, never a row-at-a-time lookup:

- Key presence checks probe the stored table with the batch's distinct keys. Adaptive
  execution broadcasts them when they are small.
- First-wins deduplication takes ``min(load_seq, source_path, position)`` per key
  with a map-side partial aggregate, so a key repeated across a third of the batch
  costs one combined row per task, then joins back.

Runs are rerunnable. A run is identified by its ``load_ts`` and the batch's content. Its source statuses,
data rows and each table's classification are written once to the run's folder
before any append; an interrupted run of the same batch resumes from those
frozen decisions, and every append skips keys the table already holds, so no row is
lost or stored twice and stored rows never change. A finished run is marked
committed; loading the same batch again starts a fresh run, which finds every key
already loaded.

Runs can be undone. A run writes its new rows below its own folder first and then moves
the files into the tables, where each file's name begins with the name of its run. So the
tables always tell which rows a run appended, and an undo moves exactly those files back.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parlake.model import TABLES, WAREHOUSE, TableDef, conform_to
from parlake.operators.bind import ROW_ID, bind_rows, conform_rows
from parlake.session import checkpoint_root
from parlake.sources.batch import Batch, classified_sources, read_sources

DEFAULT_LOAD_TS = dt.datetime(2025, 7, 1, 0, 0, 0)
REASONS = ["invalid_date", "missing_key", "orphan", "already_loaded", "duplicate_in_batch"]


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _jvm_path(spark, path)
    return bool(fs.exists(p))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (and its folders) on the cluster's file system."""
    p, fs = _jvm_path(spark, path)
    fs.create(p, True).close()


def has_files(spark: SparkSession, path: str) -> bool:
    """Whether a folder holds Parquet files, also those of a write that stopped part way."""
    p, fs = _jvm_path(spark, os.path.join(path, "*.parquet"))
    return bool(fs.globStatus(p))


def parquet_files(spark: SparkSession, folder: str, prefix: str = "") -> list[str]:
    """Names of the Parquet files directly in a folder that begin with ``prefix``."""
    p, fs = _jvm_path(spark, os.path.join(folder, f"{prefix}*.parquet"))
    return [f.getPath().getName() for f in fs.globStatus(p) or []]


def move_file(spark: SparkSession, source: str, target: str) -> None:
    p, fs = _jvm_path(spark, target)
    fs.mkdirs(p.getParent())
    if not fs.rename(_jvm_path(spark, source)[0], p):
        raise OSError(f"could not move {source} to {target}")


def batch_digest(batch: Batch) -> str:
    """A digest of all rows of a batch, whatever their order."""
    tables = [batch.manifest, *batch.staged.values(), batch.landed_files, batch.sheet_exports]
    sums = [df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first() for df in tables]
    return hashlib.sha256(repr([tuple(s) for s in sums]).encode()).hexdigest()[:16]


class Warehouse:
    """The four warehouse tables as Parquet folders below ``root``.

    ``base`` optionally names a read-only snapshot folder (one ``<table>.parquet`` per
    table) that the folders extend: a table reads as the snapshot plus every row
    appended below ``root``. Appends only ever add files.
    """

    def __init__(self, spark: SparkSession, root: str, base: str | None = None):
        self.spark = spark
        self.root = root
        self.base = base

    def table_path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def read(self, name: str, without_run: str | None = None) -> DataFrame:
        """A table as stored, or as it would be without the rows that one run appended."""
        t = TABLES[name]
        parts = []
        if self.base is not None:
            parts.append(conform_to(self.spark.read.parquet(os.path.join(self.base, f"{name}.parquet")), t))
        if has_files(self.spark, self.table_path(name)):
            own = self.spark.read.parquet(self.table_path(name))
            if without_run is not None:
                own = own.where(~F.startswith(F.col("_metadata.file_name"), F.lit(run_prefix(without_run))))
            parts.append(conform_to(own, t))
        if not parts:
            return self.spark.createDataFrame([], t.schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def append(self, name: str, rows: DataFrame) -> None:
        conform_to(rows, TABLES[name]).write.mode("append").parquet(self.table_path(name))

    def run_dir(self, run: str) -> str:
        return os.path.join(self.root, "_load_runs", run)

    def take_in(self, name: str, run: str) -> None:
        """Move the files that a run wrote for a table into the table; goes on where it stopped."""
        own = os.path.join(self.run_dir(run), "appended", name)
        for file in parquet_files(self.spark, own):
            move_file(self.spark, os.path.join(own, file), os.path.join(self.table_path(name), run_prefix(run) + file))

    def take_out(self, name: str, run: str) -> None:
        """Move a run's files from the table back to the run's own folder."""
        own = os.path.join(self.run_dir(run), "appended", name)
        for file in parquet_files(self.spark, self.table_path(name), run_prefix(run)):
            move_file(self.spark, os.path.join(self.table_path(name), file), os.path.join(own, file.removeprefix(run_prefix(run))))


def run_prefix(run: str) -> str:
    """How the names of a run's files begin within the tables."""
    return f"{run}--"


def compared(c, collation: str | None = None):
    """A key column as keys are compared: exactly, or under a collation such as UNICODE_CI_AI."""
    c = F.col(c) if isinstance(c, str) else c
    return c if collation is None else F.collate(c, collation)


def present_keys(batch_keys: DataFrame, stored: DataFrame, key: str, collation: str | None = None) -> DataFrame:
    """The batch's distinct non-NULL keys that occur in ``stored[key]``.

    With a collation, keys are compared under it and returned in its comparison form.
    """
    keys = batch_keys.select(compared(key, collation).alias(key)).where(F.col(key).isNotNull()).distinct()
    return stored.select(compared(key, collation).alias(key)).join(keys, key, "left_semi").distinct()


def _flag(df: DataFrame, col: str, found: DataFrame, found_col: str, flag: str,
          collation: str | None = None) -> DataFrame:
    f = found.select(F.col(found_col).alias("_k")).withColumn(flag, F.lit(True))
    return df.join(f, compared(df[col], collation) == f["_k"], "left").drop("_k").withColumn(
        flag, F.coalesce(F.col(flag), F.lit(False))
    )


def _record_key(target: str):
    return F.col(TABLES[target].key)


class LoadRun:
    """One load of a batch into a warehouse, identified by ``load_ts``.

    With ``dry=True`` nothing is written to the warehouse: classifications are
    checkpointed DataFrames, and parents "loaded in this run" come from the parent's
    classification. ``run_name`` names the run's folder (default: from ``load_ts``);
    with ``reuse_committed`` a finished run of that name is returned, not repeated.

    Keys compare exactly by default. With ``key_collation="UNICODE_CI_AI"`` they compare
    ignoring case and accents, in every check and in first-wins; a child row whose
    parent matches that way stores the parent's spelling of the key.

    With ``sources_in_sequence`` the result equals loading each source on its own, in
    (load_seq, source_path) order, on the tables the previous source left: a parent
    counts only if stored or loaded by an earlier source, a key first loaded by an
    earlier source is ``already_loaded``, and duplicates are found within a source.
    Each rule is a per-key minimum over source order, so any number of sources load in
    one pass.

    With ``only``, just that table and its parents are classified and loaded.
    """

    def __init__(
        self,
        batch: Batch,
        warehouse: Warehouse | None,
        load_ts: dt.datetime = DEFAULT_LOAD_TS,
        mode: str = "null",
        dry: bool = False,
        stored: dict[str, DataFrame] | None = None,
        run_name: str | None = None,
        reuse_committed: bool = False,
        key_collation: str | None = None,
        sources_in_sequence: bool = False,
        only: str | None = None,
    ):
        self.wanted = set(TABLES)
        if only:
            self.wanted = {only}
            while parent := TABLES[only].parent_table:
                self.wanted.add(only := parent)
        self.batch = batch
        self.warehouse = warehouse
        self.load_ts = load_ts
        self.mode = mode
        self.dry = dry
        self._stored = stored or {}
        self._classified: dict[str, DataFrame] = {}
        self._sources = None
        self._active: set[str] | None = None
        self.run_dir = None
        self.run_name = run_name
        self.reuse_committed = reuse_committed
        self.key_collation = key_collation
        self.sources_in_sequence = sources_in_sequence
        if not dry:
            self.run_dir = self._choose_run_dir()

    # Run state -------------------------------------------------------------------

    @property
    def spark(self) -> SparkSession:
        return self.batch.spark

    def _choose_run_dir(self) -> str:
        stamp = self.load_ts.strftime("%Y%m%dT%H%M%S%f")
        name = self.run_name or f"run-{stamp}-{batch_digest(self.batch)}"
        base = self.warehouse.run_dir(name)
        if self.reuse_committed:
            return base
        attempt = 0
        path = base
        marked = lambda marker: path_exists(self.spark, os.path.join(path, marker))
        while marked("_COMMITTED") or marked("_UNDO"):
            if marked("_UNDO") and not marked("_UNDONE"):
                undo_run(self.warehouse, os.path.basename(path))
            attempt += 1
            path = f"{base}-{attempt}"
        return path

    @property
    def name(self) -> str:
        """The run's name, by which it can be undone."""
        return os.path.basename(self.run_dir)

    def _frozen(self, name: str, build) -> DataFrame:
        if self.dry:
            # Nothing is written to the warehouse; a reliable checkpoint still cuts
            # the lineage so later checks do not recompute the sources.
            checkpoint_root(self.spark)
            return build().checkpoint()
        return self.spark.read.parquet(self._freeze(name, build))

    def _freeze(self, name: str, build) -> str:
        """Write a result to the run's folder unless an earlier attempt finished it."""
        path = os.path.join(self.run_dir, name)
        if not path_exists(self.spark, os.path.join(path, "_FROZEN")):
            build().write.mode("overwrite").parquet(path)
            touch(self.spark, os.path.join(path, "_FROZEN"))
        return path

    def stored(self, name: str) -> DataFrame:
        """A table as stored now (before this run's append of that table)."""
        if name in self._stored:
            return self._stored[name]
        return self.warehouse.read(name)

    # Sources -----------------------------------------------------------------------

    def sources(self) -> tuple[DataFrame, DataFrame]:
        if self._sources is None:
            read = self._frozen("read", lambda: read_sources(self.batch))
            status, rows = classified_sources(self.batch, read)
            self._sources = (self._frozen("status", lambda: status), self._frozen("rows", lambda: rows))
        return self._sources

    def status(self) -> DataFrame:
        return self.sources()[0]

    def rows(self) -> DataFrame:
        return self.sources()[1]

    def conformed(self, target: str) -> DataFrame:
        return conform_rows(bind_rows(self.rows(), target), target, self.load_ts, self.mode)

    # Classification ------------------------------------------------------------------

    def parent_keys(self, t: TableDef) -> DataFrame:
        """Parent keys after this run's parent load: stored ones plus those it loads."""
        pk = TABLES[t.parent_table].key
        loaded = self.classify(t.parent_table).where(F.col("outcome") == "loaded").select(pk)
        return self.stored(t.parent_table).select(pk).unionByName(loaded)

    def active_tables(self) -> set[str]:
        """Target tables that have at least one loading source in this run.

        The status table has one row per manifest source, so this reads at most four
        distinct names back to the driver.
        """
        if self._active is None:
            loaded = self.status().where(F.col("status") == "loaded")
            self._active = self.wanted & {r[0] for r in loaded.select("target_table").distinct().collect()}
        return self._active

    def _empty_classification(self, target: str) -> DataFrame:
        t = TABLES[target]
        fields = [
            T.StructField("source_path", T.StringType()), T.StructField("load_seq", T.IntegerType()),
            T.StructField("position", T.LongType()), T.StructField("target_table", T.StringType()),
            T.StructField("record_key", T.StringType()), *t.schema.fields,
            T.StructField("outcome", T.StringType()),
        ]
        return self.spark.createDataFrame([], T.StructType(fields))

    def classify(self, target: str) -> DataFrame:
        if target not in self._classified:
            if target not in self.active_tables():
                self._classified[target] = self._empty_classification(target)
            else:
                self._classified[target] = self._frozen(
                    f"classified/{target}", lambda: self._classify(target)
                )
        return self._classified[target]

    def _classify(self, target: str) -> DataFrame:
        t = TABLES[target]
        coll = self.key_collation
        df = self.conformed(target)
        key = F.col(t.key)
        df = _flag(df, t.key, present_keys(df, self.stored(target), t.key, coll), t.key, "_stored", coll)
        checks = []
        if target == "loan_payment":
            checks.append((F.col("date_paid").isNull(), "invalid_date"))
            checks.append((key.isNull() | F.col("loan_id").isNull(), "missing_key"))
        else:
            checks.append((key.isNull(), "missing_key"))
        source_order = F.struct("load_seq", "source_path")
        if t.parent_table:
            parents = self.parent_keys(t)
            pk = TABLES[t.parent_table].key
            if self.sources_in_sequence:
                stored_parents = self.stored(t.parent_table).select(pk)
                found = present_keys(df.select(F.col(t.parent_key).alias(pk)), stored_parents, pk, coll)
                df = _flag(df, t.parent_key, found, pk, "_parent_stored", coll)
                loaded_at = (
                    self.classify(t.parent_table).where(F.col("outcome") == "loaded")
                    .groupBy(compared(pk, coll).alias("_pk"))
                    .agg(F.min(source_order).alias("_parent_at"))
                )
                df = df.join(loaded_at, compared(df[t.parent_key], coll) == loaded_at["_pk"], "left").drop("_pk")
                # The parent table may already hold this run's appends; a key this run
                # loads was not stored before it, so only its source order counts.
                stored_before = F.col("_parent_stored") & F.col("_parent_at").isNull()
                df = df.withColumn(
                    "_parent", stored_before | F.coalesce(F.col("_parent_at") < source_order, F.lit(False)),
                )
            else:
                found = present_keys(df.select(F.col(t.parent_key).alias(pk)), parents, pk, coll)
                df = _flag(df, t.parent_key, found, pk, "_parent", coll)
            checks.append((F.col(t.parent_key).isNotNull() & ~F.col("_parent"), "orphan"))
            if coll is not None:
                spelling = parents.where(F.col(pk).isNotNull()).groupBy(
                    compared(pk, coll).alias("_pk")
                ).agg(F.min(F.col(pk).cast("string")).alias("_spelling"))
                df = df.join(spelling, compared(df[t.parent_key], coll) == spelling["_pk"], "left").withColumn(
                    t.parent_key, F.coalesce(F.col("_spelling"), F.col(t.parent_key))
                ).drop("_pk", "_spelling")
        checks.append((F.col("_stored"), "already_loaded"))
        reason = F.lit(None).cast("string")
        for cond, name in reversed(checks):
            reason = F.when(cond, F.lit(name)).otherwise(reason)
        df = df.withColumn("_reason", reason)
        order = F.struct("load_seq", "source_path", "position")
        winners = (
            df.where(F.col("_reason").isNull())
            .groupBy(compared(t.key, coll).alias("_gk"))
            .agg(F.min(order).alias("_first"))
        )
        df = df.join(winners, compared(df[t.key], coll) == winners["_gk"], "left").drop("_gk")
        later_source = F.struct(F.col("_first.load_seq"), F.col("_first.source_path")) != source_order
        first_wins = F.when(order == F.col("_first"), F.lit("loaded")).otherwise(F.lit("duplicate_in_batch"))
        if self.sources_in_sequence:
            first_wins = F.when(later_source, F.lit("already_loaded")).otherwise(first_wins)
        outcome = F.coalesce(F.col("_reason"), first_wins)
        return df.select(
            *ROW_ID,
            F.lit(target).alias("target_table"),
            _record_key(target).alias("record_key"),
            *t.columns,
            outcome.alias("outcome"),
        )

    # Writing -------------------------------------------------------------------------

    def apply(self, target: str) -> None:
        """Append the table's loaded rows whose keys it does not hold yet."""
        t = TABLES[target]

        def new_rows() -> DataFrame:
            loaded = self.classify(target).where(F.col("outcome") == "loaded").select(*t.columns)
            already = present_keys(loaded, self.warehouse.read(target), t.key, self.key_collation)
            new = _flag(loaded, t.key, already, t.key, "_held", self.key_collation).where(~F.col("_held"))
            return conform_to(new.drop("_held"), t)

        self._freeze(f"appended/{target}", new_rows)
        self.warehouse.take_in(target, self.name)

    @property
    def committed(self) -> bool:
        return self.run_dir is not None and path_exists(self.spark, os.path.join(self.run_dir, "_COMMITTED"))

    def run(self) -> DataFrame:
        """Load every table, parents first; returns outcome counts per table.

        A run already committed (possible only with ``reuse_committed``) is not
        repeated; its recorded outcomes are returned.
        """
        if self.dry:
            raise ValueError("a dry run writes nothing; use classify()")
        if self.committed:
            return self.outcomes()
        for t in WAREHOUSE:
            if t.name in self.active_tables():
                self.classify(t.name)
                self.apply(t.name)
        self._frozen("rejects", self._rejects)
        touch(self.spark, os.path.join(self.run_dir, "_COMMITTED"))
        return self.outcomes()

    def all_classified(self) -> DataFrame:
        out = None
        for t in WAREHOUSE:
            df = self.classify(t.name).select(*ROW_ID, "target_table", "record_key", "outcome")
            out = df if out is None else out.unionByName(df)
        return out

    def outcomes(self) -> DataFrame:
        return self.all_classified().groupBy("target_table", "outcome").agg(
            F.count(F.lit(1)).alias("n_rows")
        )

    def _rejects(self) -> DataFrame:
        return self.all_classified().where(F.col("outcome") != "loaded").select(
            "source_path", "position", "target_table", "record_key", F.col("outcome").alias("reason")
        )

    def rejects(self) -> DataFrame:
        return self._frozen("rejects", self._rejects)

    def table_outcomes(self, target: str) -> DataFrame:
        return self.classify(target).select(
            "source_path", "position", F.col("record_key").alias(TABLES[target].key), "outcome"
        )

    def reconcile(self) -> DataFrame:
        per_source = self.all_classified().groupBy("source_path").agg(
            F.count_if(F.col("outcome") == "loaded").alias("n_loaded"),
            F.count_if(F.col("outcome") != "loaded").alias("n_rejected"),
        )
        st = self.status().where(F.col("status") == "loaded").select(
            F.col("path").alias("source_path"), "target_table", F.col("n_rows").alias("n_read")
        )
        return st.join(per_source, "source_path", "left").select(
            "source_path", "target_table", "n_read",
            F.coalesce("n_loaded", F.lit(0)).cast("bigint").alias("n_loaded"),
            F.coalesce("n_rejected", F.lit(0)).cast("bigint").alias("n_rejected"),
        )


def undo_run(warehouse: Warehouse, run: str) -> DataFrame:
    """Take back what a load run appended; returns the rows removed from each table.

    Children leave before their parents. All other rows stay, later loads' rows included.
    The run's folder keeps its files and a record that it was undone; the batch can then be
    loaded again. An undo that stopped part way is finished by calling this again, or by the
    next load of the same batch. Undoing an undone run removes nothing.
    """
    spark, folder = warehouse.spark, warehouse.run_dir(run)
    if not path_exists(spark, folder):
        raise ValueError(f"no load run named {run}")
    done = os.path.join(folder, "_UNDONE")
    undone_before = path_exists(spark, done)
    touch(spark, os.path.join(folder, "_UNDO"))
    counts = []
    for t in reversed(WAREHOUSE):
        warehouse.take_out(t.name, run)
        own = os.path.join(folder, "appended", t.name)
        removed = 0 if undone_before or not has_files(spark, own) else spark.read.schema(t.schema).parquet(own).count()
        counts.append((t.name, removed))
    touch(spark, done)
    return spark.createDataFrame(counts, "table_name string, n_removed bigint")


def table_counts(warehouse: Warehouse) -> DataFrame:
    """Rows per warehouse table."""
    out = None
    for t in WAREHOUSE:
        df = warehouse.read(t.name).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(t.name).alias("table_name"), "n_rows"
        )
        out = df if out is None else out.unionByName(df)
    return out


# Batch checks that need no write --------------------------------------------------

def batch_keys(rows: DataFrame) -> DataFrame:
    """Each data row's own key, conformed (cut to length; empty is NULL)."""
    out = None
    for t in WAREHOUSE:
        bound = bind_rows(rows, t.name)
        key_src = t.key if t.name != "loan_payment" else "payment_id"
        n = t.lengths[t.key]
        df = bound.select(
            *ROW_ID, F.lit(t.name).alias("target_table"),
            F.substring(F.when(F.col(key_src) != "", F.col(key_src)), 1, n).alias("record_key"),
        )
        out = df if out is None else out.unionByName(df)
    return out


def dedupe_first_wins(rows: DataFrame) -> DataFrame:
    """Per target table and key: the first row in source order and how many rows share it."""
    keys = batch_keys(rows).where(F.col("record_key").isNotNull())
    agg = keys.groupBy("target_table", "record_key").agg(
        F.min(F.struct("load_seq", "source_path", "position")).alias("first"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    return agg.select(
        "target_table", "record_key",
        F.col("first.source_path").alias("source_path"),
        F.col("first.position").alias("position"),
        "n_rows",
    )


def skip_existing_keys(rows: DataFrame, stored: dict[str, DataFrame]) -> DataFrame:
    """Batch rows whose key is already stored in their target table."""
    keys = batch_keys(rows).where(F.col("record_key").isNotNull())
    out = None
    for t in WAREHOUSE:
        mine = keys.where(F.col("target_table") == t.name)
        found = present_keys(mine.select(F.col("record_key").alias(t.key)), stored[t.name], t.key)
        df = mine.join(found.withColumnRenamed(t.key, "record_key"), "record_key", "left_semi")
        out = df if out is None else out.unionByName(df)
    return out.select("source_path", "position", "target_table", "record_key")


def resent_key_changes(run: LoadRun, stored: dict[str, DataFrame]) -> DataFrame:
    """Batch rows that resend a stored key with different values, naming the columns."""
    out = None
    for t in WAREHOUSE:
        conf = run.conformed(t.name).where(F.col(t.key).isNotNull())
        compare = [c for c in t.columns if c != "created_at"]
        found = present_keys(conf, stored[t.name], t.key)
        s = stored[t.name].join(found, t.key, "left_semi").select(
            t.key, *[F.col(c).alias(f"_s_{c}") for c in compare if c != t.key]
        )
        j = conf.join(s, t.key, "inner")
        changed = F.array_compact(F.array(*[
            F.when(~F.col(c).eqNullSafe(F.col(f"_s_{c}")), F.lit(c)) for c in compare if c != t.key
        ]))
        df = j.select(
            "source_path", "position", F.lit(t.name).alias("target_table"),
            F.col(t.key).alias("record_key"), changed.alias("changed_columns"),
        ).where(F.size("changed_columns") > 0)
        out = df if out is None else out.unionByName(df)
    return out


def enforce_foreign_keys(run: LoadRun) -> DataFrame:
    """Each child row's parent check: matched, null_parent or orphan."""
    out = None
    for t in WAREHOUSE:
        if not t.parent_table:
            continue
        conf = run.conformed(t.name)
        pk = TABLES[t.parent_table].key
        parents = run.parent_keys(t)
        found = present_keys(conf.select(F.col(t.parent_key).alias(pk)), parents, pk)
        df = _flag(conf, t.parent_key, found, pk, "_parent")
        check = (
            F.when(F.col(t.parent_key).isNull(), F.lit("null_parent"))
            .when(F.col("_parent"), F.lit("matched"))
            .otherwise(F.lit("orphan"))
        )
        df = df.select(
            "source_path", "position", F.lit(t.name).alias("target_table"),
            F.col(t.parent_key).alias("parent_key"), check.alias("check"),
        )
        out = df if out is None else out.unionByName(df)
    return out


def create_warehouse(spark: SparkSession, database: str, location: str) -> DataFrame:
    """Create the database and the four typed tables over ``location``/<table>, if absent.

    The tables are Parquet tables in the session catalog whose folders are the ones a
    :class:`Warehouse` rooted at ``location`` appends to; the statement can be rerun.
    Parquet tables take no key constraints, so keys are enforced by the load.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    for t in WAREHOUSE:
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{database}`.`{t.name}` ({t.ddl()}) "
            f"USING parquet LOCATION '{os.path.join(location, t.name)}'"
        )
    return spark.createDataFrame([(database, t.name, t.key) for t in WAREHOUSE],
                                 "database string, table_name string, key string")


def fill_new_tables(spark: SparkSession, database: str, tables: dict[str, DataFrame]) -> None:
    """Store the given rows in the catalog tables that hold none yet."""
    for t in WAREHOUSE:
        name = f"`{database}`.`{t.name}`"
        if spark.table(name).isEmpty():
            conform_to(tables[t.name], t).write.insertInto(name)


def describe_warehouse(spark: SparkSession, database: str) -> DataFrame:
    """One row per column of the catalog tables: its declaration, and the values it holds."""
    out = None
    for t in WAREHOUSE:
        columns = [
            F.struct(
                F.lit(i).alias("position"), F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.lit(t.lengths.get(f.name)).cast("int").alias("max_length"),
                F.lit(f.name == t.key or (t.parent_required and f.name == t.parent_key)).alias("required"),
                F.lit(t.parent_table if f.name == t.parent_key else None).cast("string").alias("parent_table"),
                F.col(f.name).alias("n_values"),
            )
            for i, f in enumerate(t.schema.fields, start=1)
        ]
        counts = spark.table(f"`{database}`.`{t.name}`").agg(*[F.count(c).alias(c) for c in t.columns])
        df = counts.select(F.lit(t.name).alias("table_name"), F.explode(F.array(*columns)).alias("c")).select("table_name", "c.*")
        out = df if out is None else out.unionByName(df)
    return out


def refresh_catalog(spark: SparkSession, database: str) -> None:
    """Make catalog tables see files appended since they were last read."""
    for t in WAREHOUSE:
        spark.catalog.refreshTable(f"`{database}`.`{t.name}`")
