"""Course-offer recommendations on Spark, from operational tables to a serving table."""

import sys

from pyspark import cloudpickle

# Pickle the few NumPy routines that run inside tasks by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
