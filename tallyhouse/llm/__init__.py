"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame of documents with an integer ``doc_id``, a ``text`` column and, where documented, ``lang``
or ``source``. Spark handles partitioning, aggregation and joins; within a task, NumPy processes about a megabyte
of text at a time. Words and word sequences are compared by 64-bit hashes. Additional columns may have any type
that Spark converts to Arrow, which excludes year-month intervals. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy and PyArrow but do not need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
