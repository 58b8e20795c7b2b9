"""Screen generated crystal structures on Spark: read, validate, score and diagnose failures."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package's code by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
