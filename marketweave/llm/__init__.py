"""Operators that prepare a text corpus for training language models.

Each operator reads only the columns it documents, so extra columns never affect the result,
regardless of their names. ``jobs`` applies the operators to stored tables.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
