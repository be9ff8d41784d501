"""A transaction data lake on Spark: producer -> topic -> bronze -> silver -> gold, with audits and reports."""

import sys

from pyspark import cloudpickle

# Pickle the few functions that run inside tasks by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
