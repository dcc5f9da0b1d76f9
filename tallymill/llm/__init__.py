"""Operators that prepare a text corpus for training language models. Nothing else in the library depends on them.

A *document* is a row with an integer `doc_id` and a string `text`. Operators that add columns overwrite input columns
of the same name and preserve all others.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need its dependencies installed but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
