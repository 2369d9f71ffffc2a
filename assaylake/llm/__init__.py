"""Operators that prepare a text corpus for training language models.

They read documents with the columns ``doc_id`` and ``text``. Nothing else in the library depends
on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed. Broadcast
# variables use a different pickler, so they must contain only built-in values and arrays.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
