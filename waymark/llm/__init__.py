"""Prepare text corpora for language model training: scan, filter, deduplicate, mix, pack, shard and archive.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Unless an operator documents otherwise:

- Null text is treated as an empty string, and text of any length is processed without truncation.
- A null ``doc_id`` is preserved and sorts last.
- Every row is a separate document, even if the row or its id is duplicated.
- Empty input produces an empty result with the usual schema.
- Extra columns are ignored by reporting operators and passed through by those that return documents. An input
  column is overwritten if the operator adds a column with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value into task closures, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
