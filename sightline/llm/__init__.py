"""Operators that prepare text corpora for language-model training.

Tasks that run numpy code receive this package's functions by value, so executors need only numpy
and pyarrow, not an installed copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
