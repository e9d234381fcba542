"""Operators that prepare text for training language models.

Each module holds one operator with its own interface; ``jobs`` applies them,
with production settings, to the tables of an extract. Nothing else in the
library imports this sub-package.
"""

import sys

from pyspark import cloudpickle

# Send the functions that run in tasks by value: executors need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
