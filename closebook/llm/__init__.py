"""Operators that turn a text corpus into training data for language models. See README.md in this folder."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors need numpy and pyarrow but do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
