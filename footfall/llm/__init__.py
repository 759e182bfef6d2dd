"""Text corpus preparation for language model training: filtering, deduplication, mixing, tokenisation and sharding.

Every operator takes a DataFrame with an integer ``doc_id`` and a string ``text``. Null text is treated as empty.
Operators that add columns overwrite existing columns of the same name and preserve all others.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not have to be installed on executors. They need NumPy, pandas and Arrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
