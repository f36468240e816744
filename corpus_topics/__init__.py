"""Title extraction, keyword extraction and topic modeling for large document archives on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle by value so that the few helpers that run inside tasks are serialized with them, and
# executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
