"""Operators that prepare text corpora for training language models.

Each operator takes DataFrames and returns a DataFrame. Operators that materialize intermediate tables
take a `Scratch` directory, which must remain available for as long as the result is in use.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need the third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
