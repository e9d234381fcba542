"""Spark ML jobs over the sales fact and order headers."""

import sys

from pyspark import cloudpickle

# Send the functions that run in tasks by value: executors need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
