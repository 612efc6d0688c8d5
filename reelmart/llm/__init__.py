"""Operators that prepare a text corpus for training language models.

Documents are rows with `doc_id` and `text` columns. Unless an operator documents otherwise:

- Null text is treated as empty.
- Text of any length is processed without truncation.
- Each input row produces one output row, including duplicates and rows with no ID.
- Empty input produces empty output.
- Extra columns are ignored, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
