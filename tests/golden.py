"""A small hand-made portfolio with one loan per behaviour of the PAR query.

All rows are made up for the tests. Dates are in 2022.
"""

import datetime as dt
from decimal import Decimal

from parlake.model import BORROWER, LOAN, PAYMENT, SCHEDULE

TS = dt.datetime(2024, 1, 1)


def d(mmdd):
    if mmdd is None:
        return None
    m, day = mmdd.split("-")
    return dt.date(2022, int(m), int(day))


def money(x, scale=2):
    return None if x is None else Decimal(x).quantize(Decimal(1).scaleb(-scale))


BORROWERS = [("B1", "S1", "C1", "00001"), ("B2", "S1", "C2", "00002"), ("B3", "S2", "C3", "00003")]
LOANS = [("L1", "B1"), ("L2", "B1"), ("L3", "B2"), ("L4", "B2"), ("L5", "B3"), ("L6", "B3"), ("L7", "B3")]
SCHEDULE_ROWS = [
    ("sch11", "L1", "02-10", 5000), ("sch12", "L1", "03-10", 10000),
    ("sch21", "L2", "02-10", 1000), ("sch22", "L2", "03-10", 1000),
    ("sch31", "L3", "02-10", 5000), ("sch32", "L3", "03-10", 10000),
    ("sch41", "L4", "02-10", 3000),
    ("sch51", "L5", "02-10", 2000),
    ("sch71", "L7", "02-10", None),
]
PAYMENT_ROWS = [
    ("L1", "pay11", 5000, "02-15"), ("L1", "pay12", 10000, "03-12"),
    ("L2", "pay21", 1000, "02-10"), ("L2", "pay22", 1000, "03-10"),
    ("L4", "pay41", 1000, "02-09"),
    ("L5", "pay51", 1000, "02-13"), ("L5", "pay52", 1000, "02-13"), ("L5", "pay53", 500, None),
    ("L6", "pay61", 700, "02-20"),
    ("L7", "pay71", 100, "02-11"),
]


def golden_tables(spark):
    borrowers = spark.createDataFrame(
        [(b, s, c, z, TS) for b, s, c, z in BORROWERS], BORROWER.schema
    )
    loans = spark.createDataFrame(
        [(loan, b, dt.date(2022, 1, 10), 2, money("10"), money("20000"), money("0"), "monthly",
          dt.date(2022, 3, 10), TS) for loan, b in LOANS],
        LOAN.schema,
    )
    schedule = spark.createDataFrame(
        [(s, loan, d(due), money(a), TS) for s, loan, due, a in SCHEDULE_ROWS], SCHEDULE.schema
    )
    payments = spark.createDataFrame(
        [(loan, p, money(a, 4), d(paid), TS) for loan, p, a, paid in PAYMENT_ROWS], PAYMENT.schema
    )
    return borrowers, loans, schedule, payments
