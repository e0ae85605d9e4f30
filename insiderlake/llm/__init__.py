"""Operators for preparing language-model training data, as Spark jobs.

Each module holds one operator that takes DataFrames and returns DataFrames;
``queries`` applies them to a folder of corpus tables.  Nothing else in the
library imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Tasks carry the code of this subpackage along, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
