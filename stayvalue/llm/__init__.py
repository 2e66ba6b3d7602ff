"""Text corpus preparation for language-model training: filtering, scanning, deduplication and tokenization.

The rest of the library does not depend on this package. Conventions:

* Operators that report on documents read only the specified columns, and return one row per
  input row with ``doc_id`` and the results. Other columns are ignored, regardless of their names.
* Operators that clean a corpus (``drop_*``, ``redact_*``) preserve the input columns.
* Null text is treated as empty, long texts are never truncated, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
