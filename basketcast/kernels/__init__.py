"""NumPy routines that tasks run on one bounded tile or block of rows.

They import nothing from the rest of the package and travel with the task, so executors need only
NumPy and PyArrow.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
