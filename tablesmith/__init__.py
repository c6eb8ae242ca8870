"""Spark jobs that load raw data into clean, keyed and audited tables, and report on them."""

import sys

from pyspark import cloudpickle

# Pickle the Python helpers that run inside tasks by value,
# so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
