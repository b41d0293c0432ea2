"""Ground-level PM2.5 estimation from satellite aerosol, weather and monitor data, on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle the few executor-side functions by value, so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
