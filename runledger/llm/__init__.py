"""Operators that turn a raw text corpus into training data. Nothing else in the library imports this package.

Unless documented otherwise, operators drop rows with a null id, deduplicate by id (``steps.deduplicate_by_id``),
treat null text as an empty string, and read only the columns they reference.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors only need the third-party dependencies installed, not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
