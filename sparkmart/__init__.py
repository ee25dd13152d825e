"""Turn messy, append-only records into a tested star schema with Spark.

The package is layered; each layer depends only on those listed before it:

``functions``  column expressions for text, ranges, bucketing, keywords, timestamps and JSON
``operators``  generic DataFrame transformations
``sources``    input definitions, landed responses, the archive and the warehouse
``quality``    data quality tests and the suite that runs them
``models``     the five breed catalogue models and their tests
``plans``      batch jobs, each called as ``job(spark, data_dir)``
``streaming``  streaming jobs that update tables incrementally
"""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle the package by value so it ships with each task and doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
