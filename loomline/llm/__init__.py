"""Operators that prepare text and vectors for training language models.

Each module is one operator: a function from DataFrames to a DataFrame.
``reports`` applies them to a folder of tables.  Nothing else in the library
imports this package.

Functions that run inside tasks travel by value, so the executors need numpy,
pyarrow and pandas but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
