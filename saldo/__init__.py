"""saldo: Spark jobs for quarterly expense filings of health insurance operators.

Raw ledger archives and operator registries go in; a consolidated, quality-flagged
expense table, an operator-by-state report, a star schema and the analytical and
browsing queries built on them come out. Every job is a DataFrame plan, so Catalyst
prunes columns, pushes filters to the Parquet scans and plans the shuffles.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# The few functions that run in Python workers (archive scanning, name folding, URL
# resolution) are shipped with the tasks by value, so executors need no installed
# copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
