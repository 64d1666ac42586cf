"""Training-data preparation: filters, deduplication, decontamination and mixing of text corpora."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors whole, so they need no copy of it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
