"""Traffic analytics on Spark for object detections from fixed cameras."""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that they are serialised with each task. Executors
# then need only numpy and pyarrow, not an installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
