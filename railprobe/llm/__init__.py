"""Preparing text corpora for language-model training, as Spark jobs."""

import sys

from pyspark import cloudpickle

# Functions of this subpackage travel to the Python workers with their tasks,
# so executors need only the public packages that they use.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
