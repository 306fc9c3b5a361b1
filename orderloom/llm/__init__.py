"""Prepare text corpora for language-model training: web archives, deduplication, scoring, filtering and mixing.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that the library does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
