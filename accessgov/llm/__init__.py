"""Text corpus preparation for language model training: filtering, deduplication, mixing and tokenisation.

This subpackage uses the library's shared join and scratch table helpers. No other part of the library depends on it.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
