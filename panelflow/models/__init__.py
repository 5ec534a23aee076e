"""Numeric kernels that run on Arrow batches inside Spark tasks.

They are pickled by value and shipped with each job, so the package need not be installed on the
executors. To keep it that way, these modules must not import from the rest of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
