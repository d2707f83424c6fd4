"""Operators that prepare text corpora for training language models.

Python functions of this package travel to Spark's workers by value, so
executors need numpy and pyarrow but no installed copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
