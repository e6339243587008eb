"""NumPy kernels that run inside Spark tasks, on one Arrow batch or bounded group at a time."""

import sys

from pyspark import cloudpickle

# Pickle the kernels by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
