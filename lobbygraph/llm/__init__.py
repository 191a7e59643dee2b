"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this package. Its operators follow these conventions:

- Documents are rows with an integer ``doc_id`` and a ``text``. Null text is treated as empty.
- Ids may be duplicated or null. Processing is keyed by a digest of the text, so duplicate texts are
  processed once and every row receives its result.
- Operators that add columns pass all other columns through. An added column replaces any input
  column with the same name.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
