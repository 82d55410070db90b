"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer `doc_id` and a string `text`. Row-wise operators preserve all
other columns, overwriting any that share a name with an output column. Cross-document operators
read only those two columns and return results keyed by `doc_id`.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
