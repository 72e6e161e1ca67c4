"""Preparing text for language-model training: scans, filters, deduplication, mixing, sharding.

Each module holds one operator that takes and returns DataFrames;
``queries`` applies them to the tables of a folder.  Nothing outside this
subpackage imports it.

Shared rules: a null text counts as an empty one unless an operator says
otherwise, tables may be empty, and an input column whose name an operator
uses for a result is replaced by that result.
"""

import sys

from pyspark import cloudpickle

# Functions of this subpackage travel to executors with the tasks that use them,
# so executors need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
