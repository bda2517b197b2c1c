"""Corpus preprocessing for language model training.

Operators take a DataFrame with an integer `doc_id` and a `text` column. Unless documented otherwise, they return
every input row once with all its columns and add their output columns, replacing any input column of the same
name. Null text is treated as empty, ids may be null or duplicated, and empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
