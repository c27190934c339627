"""Preparation of text corpora for language-model training: cleaning, deduplication, mixing, encoding, search."""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with them: executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
