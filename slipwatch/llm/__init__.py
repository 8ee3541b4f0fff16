"""Operators that prepare text for LLM training. The rest of the library does not depend on them.

Documents are DataFrames with an integer ``doc_id`` and a ``text`` column. Unless an operator states
otherwise, null text is treated as empty, every row is a document even if its id is null or
duplicated, other columns never affect the result, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
