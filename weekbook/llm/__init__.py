"""Text preprocessing for language model training: filtering, deduplication, scoring and packing.

Every operator reads ``doc_id`` and ``text`` from its input and is unaffected by other columns, regardless of
their names. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
