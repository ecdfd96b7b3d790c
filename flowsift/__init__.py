"""Spark jobs for the lifecycle of a network-flow classifier, from raw exports to model monitoring."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few functions that run inside tasks by value, so executors do not need the package installed.
# They must not reference code that builds DataFrames, which would be serialized with them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
