"""Operators that turn web pages, documents and conversations into training data for language models.

Nothing else in meterline depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value so that executors do not need meterline installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
