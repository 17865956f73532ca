"""LLM training data preparation: filtering, deduplication, search and tokenization.

The operators take DataFrames and column names. ``queries`` applies each of them to a whole table.
Nothing in the warehouse depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
