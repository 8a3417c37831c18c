"""Binary classification of large tables on Spark: load, profile, encode, split, train, tune, score."""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors need only NumPy and PyArrow installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
