"""Operators that prepare text corpora for training language models.

Functions of this package run inside Spark's Python workers, which may not
have the package on their path; they are therefore shipped by value.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
