"""Text corpus preprocessing for language model training.

Nothing else in the library depends on this subpackage. Its operators take and return DataFrames, and
``queries`` applies each of them to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that the library does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
