"""Administrative and postal boundaries on Spark: build regions and maps from code registers and polygon layers."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task functions and their helpers by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
