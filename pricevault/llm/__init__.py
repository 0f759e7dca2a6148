"""Text preprocessing for LLM training: filtering, deduplication, tokenization and sequence packing.

The operators take a DataFrame with ``doc_id`` and ``text`` and ignore all other columns, regardless
of name. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
