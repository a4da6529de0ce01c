"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator that takes DataFrames and parameters and returns
DataFrames.  ``jobs`` applies the operators to the tables of a data folder.
"""

import sys

from pyspark import cloudpickle

# The functions that run inside tasks travel with the job, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
