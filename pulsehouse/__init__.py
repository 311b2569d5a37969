"""A Spark warehouse and analytics library for wearable payloads and morning questionnaires."""

import sys

from pyspark import cloudpickle

# Pickle the few NumPy helpers used in tasks by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
