"""cartload: turn raw trip files into typed, queryable tables with Spark.

Sources read CSV (plain or gzip), Parquet and folders of text files; column
functions type text exactly; operators number, limit, profile and validate
rows; sinks replace or append catalog and JDBC tables and write
day-partitioned Parquet; plans hold the end-to-end jobs and reports; and
streaming holds the incremental loaders.
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions that run inside Python workers travel by value, so executors
# need no installed copy of the package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
