"""Operators that prepare text corpora for training language models.

Each module holds one operator and the query that applies it to the tables of a
folder. The functions that run inside Python workers are shipped by value, so
executors need numpy and pyarrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
