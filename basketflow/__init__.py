"""basketflow: cart-abandonment analytics for retail invoice lines on Apache Spark.

Every operator takes and returns Spark DataFrames; jobs in ``basketflow.plans``
read the input tables from a folder and compose the operators.
"""

__version__ = "0.1.0"

import sys

from pyspark import cloudpickle

# Functions sent to Spark's Python workers carry the library's code with them, so that executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
