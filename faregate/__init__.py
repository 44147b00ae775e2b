"""Faregate: cleaning, aggregation and analysis of transit ridership data on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle functions that run in Python workers by value, so executors don't need faregate installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
