"""Operators that prepare text corpora for language-model training.

The functions that run inside executors live in this package.  They are
pickled by value, so a job needs no installation of the package on its workers.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
