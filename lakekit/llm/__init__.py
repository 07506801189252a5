"""Operators that prepare text for language-model training: filters, deduplication, privacy, packing.

Tasks carry this subpackage's code with them, so executors need no copy of it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
