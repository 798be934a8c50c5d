"""Operators that turn raw web text into training data for language models.

Executors may run without this package on their path, so functions of these modules travel
to them by value.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
