"""Build language-model training data on Spark: score, deduplicate, mix and pack documents."""

import sys

from pyspark import cloudpickle

# Functions of this subpackage run in Python workers; shipping them by value means that executors
# need numpy and pyarrow, not an installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
