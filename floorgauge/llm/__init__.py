"""Operators that turn raw documents and conversations into training data for language models.

Nothing else in the library depends on this package. Its README describes each operator.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value, so the library need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
