"""Text preprocessing for LLM training: deduplication, filtering, tokenization and packing.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Most return every
input row with result columns added, overwriting any input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
