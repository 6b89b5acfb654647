"""Operators that prepare text corpora for training language models.

Each module holds one operator over DataFrames; `queries` applies them to stored tables.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with their code, so executors need no copy of
# this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
