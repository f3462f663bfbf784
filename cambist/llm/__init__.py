"""Operators that turn a web-scale corpus into training data for language models.

Row-wise operators return their input with added columns, replacing any column of the same name.
Operators that compare rows read only the specified columns and return a separate narrow table.
Both kinds treat null text as empty and produce a result for every input row, including duplicate
rows and rows with a null id.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
