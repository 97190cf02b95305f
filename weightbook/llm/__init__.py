"""Operators that turn a raw text corpus into training data for language models.

All operators handle edge cases the same way:

- The output contains the input columns plus the operator's own. An input column with the same name
  as an output column is overwritten; no other name collisions are possible.
- Empty input produces an empty result with the usual schema.
- A document is identified by its integer id and its text. Rows that match on both are duplicates
  of one document and get the same result. Rows that share only the id are different documents.
  Null ids sort last.
- Texts are never truncated.
"""

import sys

from pyspark import cloudpickle

# Pickle the kernels by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
