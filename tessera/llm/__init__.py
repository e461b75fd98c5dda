"""Operators for preparing language-model training corpora.

Every operator is a function from DataFrames to a DataFrame and treats odd input
the same way: a null text has no words, a table without rows gives a result
without rows, repeated rows are separate rows unless an operator says otherwise,
and an input column whose name an operator also returns is replaced.
"""

import sys

from pyspark import cloudpickle

# Tasks carry the code of this package, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
