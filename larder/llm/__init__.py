"""Prepare text corpora for language model training. See ``README.md`` in this directory."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors need NumPy and PyArrow but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
