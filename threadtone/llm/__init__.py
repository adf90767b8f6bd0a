"""Corpus preparation for language model training: filtering, deduplication, scoring and mixing.

Nothing else in the library depends on this package. Unless documented otherwise, its operators take
DataFrames with ``doc_id`` (integer) and ``text`` columns. Additional columns, regardless of name,
are ignored, or passed through by operators that return their input rows.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
