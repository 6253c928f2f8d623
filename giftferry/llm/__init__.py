"""Operators that prepare a text corpus for language model training. The rest of the library does not depend on them.

Unless documented otherwise, each operator takes a DataFrame with a text column and an integer id column. It either
appends its output columns, overwriting any with the same names, or returns only the id and the output columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors need NumPy and PyArrow but do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
