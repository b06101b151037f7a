"""Customer segmentation and lifetime-value analytics on Apache Spark.

Python functions of this package that run inside Spark tasks (pandas UDFs and
``mapInPandas`` steps) are shipped with the task by value, so executors need
only PySpark, pandas and NumPy, not an installed copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__: list[str] = []
