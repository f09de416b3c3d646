"""Operators that prepare text corpora for training language models.

Nothing else in the library depends on this package. ``jobs`` applies each operator to the input tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it ships with task closures and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
