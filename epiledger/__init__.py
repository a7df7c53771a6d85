"""Spark jobs that load, validate, report on and model daily epidemic counts per location."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the Python UDFs by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
