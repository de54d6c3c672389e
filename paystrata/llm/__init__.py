"""Text corpus preparation for language model training: extraction, filtering, deduplication, mixing and packing.

Operators take and return DataFrames. Unless documented otherwise, they preserve the input rows and columns, and any
column they add overwrites an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need this package's dependencies but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
