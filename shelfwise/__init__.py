"""shelfwise: Spark jobs for perishable retail stock.

The package finds stock lots likely to expire unsold, recommends markdowns,
matches that stock to shoppers whose diet and allergies allow it, reports on
inventory, waste and profit, and keeps a running stock ledger from orders.

Every operator is a function from whole DataFrames to a DataFrame, built on
Spark SQL expressions, joins, aggregates and windows, MLlib and Structured
Streaming.  The ``jobs`` module wraps each operator as a job over a folder
of Parquet tables.
"""

import sys

from pyspark import cloudpickle

from shelfwise.config import DEFAULT_AS_OF

# Functions that run inside tasks (block scoring, the ledger fold, stream
# state) are shipped with the task itself, so executors need no copy of
# this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["DEFAULT_AS_OF"]
