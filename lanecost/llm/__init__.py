"""Training data preparation for language models: filtering, deduplication, mixing, tokenization and search.

The rest of the library does not depend on this package. Its README lists the operators.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
