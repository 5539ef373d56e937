"""Text corpus preparation for language model training. Nothing else in the library depends on this package."""

import sys

from pyspark import cloudpickle

# Pickle by value to ship task code with each job, so executors need only the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
