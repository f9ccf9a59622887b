"""Operators for preparing language-model training data, one module each."""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with their job, so executors
# need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
