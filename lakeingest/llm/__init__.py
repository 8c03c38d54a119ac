"""Preparing text, web pages and embeddings as training data for language models.

Each module holds one operator on DataFrames; ``queries`` applies them to the
lake's ``documents``, ``pages``, ``embeddings`` and ``labels`` tables.
"""

import sys

from pyspark import cloudpickle

# Functions of this subpackage travel to the executors by value, so a cluster
# needs no installed copy of the package to run them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
