"""Operators that prepare large text collections for training language models."""

import sys

from pyspark import cloudpickle

# Functions travel to the Python workers with their code, so executors need not have this package
# installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
