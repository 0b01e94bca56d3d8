"""Operators that prepare text, pages and embeddings for training language models.

Each module takes and returns DataFrames. ``queries`` applies each operator to a
folder of tables with production parameters.
"""

import sys

from pyspark import cloudpickle

# Tasks receive this package's functions with the job, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
