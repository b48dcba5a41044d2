"""Web text preprocessing for LLM training: filtering, deduplication, scoring and packing.

Operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column. Additional
columns do not affect them.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
