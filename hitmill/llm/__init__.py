"""Prepare text corpora for language model training. See this package's README.md for an overview.

Operators take a DataFrame of documents with the columns `doc_id` (an integer) and `text`. Null
text is treated as an empty string. Other columns are ignored regardless of name, unless an
operator documents that it passes them through. Empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so this package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
