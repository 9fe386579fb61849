"""Headline and world-event analytics on Spark.

``functions`` provides column expressions, ``sources`` reads and writes data, ``operators`` provides
DataFrame transformations, ``streaming`` updates results incrementally, and ``plans`` combines them
into predefined jobs over a directory of tables.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few helpers that run in Python workers by value, so executors do not need this
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
