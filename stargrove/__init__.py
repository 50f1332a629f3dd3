"""Predict star ratings from review text on Spark, and evaluate the predictions."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the small amount of task-side code by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
