"""The numpy steps that run inside tasks, each on one bounded block of Arrow rows.

They travel with the tasks, so executors need numpy and pyarrow but no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
