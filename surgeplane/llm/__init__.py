"""Corpus preparation for language-model training data: scoring, matching,
cleaning, mixing and sharding of document tables."""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with the job, so executors need no copy of
# this package on their Python path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
