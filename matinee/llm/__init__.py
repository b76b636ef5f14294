"""Text corpus preprocessing for language model training. See README.md in this folder.

Operators take a DataFrame with ``doc_id`` and ``text`` columns. NumPy code that runs inside tasks
is pickled by value, so this package does not need to be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
