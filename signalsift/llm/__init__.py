"""Corpus preparation for LLM training: language ID, filtering, deduplication, redaction, packing and sharding.

Nothing else in signalsift imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
