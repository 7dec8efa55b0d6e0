"""Market-data loading, analytics and streaming on Spark."""

import sys

from pyspark import cloudpickle

# Pickle the few numeric kernels by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
