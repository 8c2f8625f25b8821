"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless
documented otherwise, null text is treated as empty, null or duplicate ``doc_id`` values are passed
through, each row is evaluated independently on its full text, empty input produces empty output,
and extra columns are ignored regardless of name. Operators that filter or rewrite documents return
exactly the input columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
