"""Text preprocessing for language-model training: filtering, deduplication, tokenization, packing and search.

Text operators take a DataFrame with an integer ``doc_id`` and a string ``text``; vector searches take one
with an integer ``vec_id`` and an array ``embedding``. Nothing else in Fareline imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
