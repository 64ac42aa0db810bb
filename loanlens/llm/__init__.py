"""Operators that turn a web-scale text corpus into training data.

Functions of this package that run inside tasks travel with their code, so
executors need the installed libraries but no copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
