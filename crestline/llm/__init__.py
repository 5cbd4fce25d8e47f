"""Operators that prepare text corpora for training language models.

All operators take DataFrames with an integer ``doc_id`` and a ``text`` column, and follow these
conventions:

- Null text is treated as empty, and texts are never truncated.
- Empty input produces an empty result with the usual schema.
- Other columns never affect the result. When an operator passes them through, any column it adds
  replaces an input column of the same name.
- IDs may be null or duplicated. Null IDs sort last.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
