"""lendwise: circulation analytics for book-lending desks on Apache Spark.

The package turns a loans table, a book catalog and a role policy into the
reports a lending desk needs: popular titles, busy hours, daily shelf
availability, overdue and probably lost loans, demand and availability
back-tests across many series at once, and late-return risk scores. Every
operator takes and returns Spark DataFrames so that Catalyst plans the work
and it runs unchanged from a laptop to a large cluster.

Layout:

* ``sources``   - typed readers of the input tables, raw-feed ingestion, CSV export.
* ``functions`` - column expressions shared by the operators.
* ``operators`` - DataFrame-in, DataFrame-out building blocks.
* ``plans``     - named jobs that read a folder of tables and compose operators.
* ``streaming`` - Structured Streaming jobs over the loan feeds.
"""

import sys

from pyspark import cloudpickle

from lendwise.params import (
    LOST_THRESHOLD_DAYS,
    REPORT_DAY,
    SPLIT_SEED,
    TEST_FRACTION,
    TRAIN_FRACTION,
)

# The few operators that run Python on executors (grouped fits) ship their
# code to the Python workers by value, so executors need no copy of this
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "LOST_THRESHOLD_DAYS",
    "REPORT_DAY",
    "SPLIT_SEED",
    "TEST_FRACTION",
    "TRAIN_FRACTION",
]
