"""Text corpus preprocessing for language model training: filtering, deduplication, tokenization and packing.

Operators take DataFrames. Unless documented otherwise, ``docs`` has a long ``doc_id`` and a string ``text`` column.
``queries`` runs the operators on the tables in a data directory. Nothing else in trialweave depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
