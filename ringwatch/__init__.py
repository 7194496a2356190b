"""Card-fraud analytics on Apache Spark.

``sources`` reads and writes tables, ``functions`` provides column expressions, ``operators`` provides DataFrame
transformations, ``models`` contains the numeric kernels that run on executors, ``jobs`` and ``streaming`` keep a
warehouse up to date, and ``plans`` exposes every result as a function of ``(spark, data_dir)``.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need numpy and pyarrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
