"""Text preprocessing operators for LLM training: filtering, deduplication, tokenisation and batching.

Unless documented otherwise, an operator takes a DataFrame with ``doc_id`` and ``text``, treats NULL text
as an empty string, and returns an empty result for empty input. Extra columns pass through unchanged
regardless of name, except that an output column overwrites an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors need only the dependencies installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
