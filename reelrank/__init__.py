"""Rating analytics and recommenders for a movie service, on Apache Spark.

Each package depends only on those listed before it: ``functions`` provides column expressions, ``sources``
reads and writes files, ``operators`` transforms DataFrames, ``stores`` persists tables and models
between runs, ``streaming`` updates them as data arrives, and ``plans`` composes all of these into jobs.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few executor-side functions by value, so executors need numpy and
# pyarrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
