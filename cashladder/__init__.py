"""cashladder: government-bond portfolio analytics on Apache Spark.

Every public function takes and returns Spark DataFrames (or builds them from a
folder of input tables).  Nothing is collected to the driver: cash flows,
income ladders, statements, recommendations and purchase projections are
computed as distributed joins, aggregates and windows over many portfolios,
auctions and scenarios at once.
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

__version__ = "0.1.0"

# The few functions that run inside Python tasks (opening workbooks and
# notice documents, rendering report workbooks, per-pair purchase searches)
# are shipped with the job by value, so executors need not have this package
# installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
