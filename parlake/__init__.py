"""parlake: a lending-portfolio warehouse and portfolio-at-risk analytics on Apache Spark.

The package loads borrower, loan, instalment-schedule and payment records from landed
CSV files, workbooks and spreadsheet exports into four keyed warehouse tables, and
computes portfolio-at-risk measures and collection reports over them. Every job is a
function from DataFrames to DataFrames, so Catalyst plans and distributes the work.

Subpackages:

- ``sources``: manifest routing, sheet grids, CSV and workbook decoding, source status.
- ``functions``: column expressions for dates, numbers, text and key folding.
- ``operators``: binding, conforming, key checks and the keyed, rerunnable load.
- ``plans``: the PAR query, the arrears ledger and the reports built on it.
- ``streaming``: Structured Streaming versions of the load and the running totals.
"""

import sys

from pyspark import cloudpickle

# Functions that run on executors (workbook and CSV decoding, key folding) are
# shipped by value, so workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

from parlake.session import build_session, checkpoint_root
from parlake.model import Tables

__all__ = ["build_session", "checkpoint_root", "Tables"]
