"""Operators that turn a raw text corpus into training data for language models."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with their code, so the executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
