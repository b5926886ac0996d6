"""Operators for preparing language-model training data."""

import sys

from pyspark import cloudpickle

# Tasks carry these functions with them, so executors need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
