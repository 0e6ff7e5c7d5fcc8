"""Preparing text corpora for language-model training.

Functions that run in Python workers are sent to the executors with their
code, so the cluster needs numpy, pandas and pyarrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
