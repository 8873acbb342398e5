"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

All operators take a DataFrame of documents with ``doc_id`` and ``text``, and follow these conventions:

- Other columns are ignored, so they cannot cause name collisions.
- Null text is treated as an empty string, and text is never truncated.
- Rows with the same ``doc_id`` are duplicates of one document. Each gets its own output row.
- Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
