"""Text corpus preprocessing for language model training.

Spark handles partitioning and shuffles; NumPy and Arrow do the computation within each task.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
