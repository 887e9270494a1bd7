"""Preparing text corpora for language-model training.

Each module holds one operator that takes and returns DataFrames; ``queries``
applies them to a folder of tables. Python functions of this package travel to
the executors by value, so the executors need no installed copy of it.
"""

import sys

from pyspark.cloudpickle.cloudpickle import register_pickle_by_value

register_pickle_by_value(sys.modules[__name__])
