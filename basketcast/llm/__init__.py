"""Operators that prepare text corpora for training language models.

Document operators read the columns `doc_id` and `text`, and follow these rules unless their own
docstring says otherwise:

* Null text is treated as an empty string. Input text is never truncated.
* Each input row produces one output row. Duplicate rows get identical results, rows with the same
  id but different text are distinct documents, and null ids are passed through like any other id.
* Empty input produces an empty result with the usual schema.
* Other columns are ignored, whatever their names. Filters and rewriters preserve them unchanged.

Task code is pickled by value, so the package does not need to be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
