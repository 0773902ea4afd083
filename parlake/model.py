"""Warehouse table definitions and table access.

Tables are data: each definition names its columns, Spark types, key, parent key and
text lengths, and the load, audit and JDBC jobs all read these definitions.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


@dataclass(frozen=True)
class TableDef:
    name: str
    schema: T.StructType
    key: str
    parent_table: str | None = None
    parent_key: str | None = None
    parent_required: bool = False
    # Declared maximum length, in characters, of each text column.
    lengths: dict[str, int] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def ddl(self) -> str:
        return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema.fields)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


BORROWER = TableDef(
    name="borrower_table",
    schema=_struct(
        ("borrower_id", T.StringType()),
        ("state", T.StringType()),
        ("city", T.StringType()),
        ("zip_code", T.StringType()),
        ("created_at", T.TimestampNTZType()),
    ),
    key="borrower_id",
    lengths={"borrower_id": 100, "state": 100, "city": 100, "zip_code": 20},
)

LOAN = TableDef(
    name="loan_table",
    schema=_struct(
        ("loan_id", T.StringType()),
        ("borrower_id", T.StringType()),
        ("date_of_release", T.DateType()),
        ("term", T.IntegerType()),
        ("interest_rate", T.DecimalType(5, 2)),
        ("loan_amount", T.DecimalType(25, 2)),
        ("downpayment", T.DecimalType(25, 2)),
        ("payment_frequency", T.StringType()),
        ("maturity_date", T.DateType()),
        ("created_at", T.TimestampNTZType()),
    ),
    key="loan_id",
    parent_table="borrower_table",
    parent_key="borrower_id",
    lengths={"loan_id": 100, "borrower_id": 100, "payment_frequency": 50},
)

SCHEDULE = TableDef(
    name="payment_schedule",
    schema=_struct(
        ("schedule_id", T.StringType()),
        ("loan_id", T.StringType()),
        ("expected_payment_date", T.DateType()),
        ("expected_payment_amount", T.DecimalType(15, 2)),
        ("created_at", T.TimestampNTZType()),
    ),
    key="schedule_id",
    parent_table="loan_table",
    parent_key="loan_id",
    lengths={"schedule_id": 100, "loan_id": 100},
)

PAYMENT = TableDef(
    name="loan_payment",
    schema=_struct(
        ("loan_id", T.StringType()),
        ("payment_id", T.StringType()),
        ("amount_paid", T.DecimalType(15, 4)),
        ("date_paid", T.DateType()),
        ("created_at", T.TimestampType()),
    ),
    key="payment_id",
    parent_table="loan_table",
    parent_key="loan_id",
    parent_required=True,
    lengths={"loan_id": 255, "payment_id": 255},
)

# Parents first: the order in which tables are created, loaded and copied.
WAREHOUSE = (BORROWER, LOAN, SCHEDULE, PAYMENT)
TABLES = {t.name: t for t in WAREHOUSE}

# Names of the landing-batch tables that accompany a warehouse snapshot.
STAGED_TABLES = ("borrower_rows", "loan_rows", "schedule_rows", "payment_rows")
BATCH_TABLES = ("source_manifest", *STAGED_TABLES, "landed_files", "sheet_exports")


class Tables:
    """Reads named tables from a folder holding one ``<name>.parquet`` per table.

    Reads are lazy; column pruning and filters reach the Parquet scan.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, name: str) -> str:
        return os.path.join(self.folder, f"{name}.parquet")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def exists(self, name: str) -> bool:
        return os.path.exists(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.read(name)


def conform_to(df: DataFrame, table: TableDef) -> DataFrame:
    """Select a table's columns in declared order, cast to the declared types."""
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in table.schema.fields])
