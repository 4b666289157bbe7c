"""Operators that prepare text corpora for training language models.

All operators take and return DataFrames, and handle edge cases consistently:

* Null text is treated as empty unless documented otherwise, and long text is never truncated.
* An empty input produces an empty result with the usual schema.
* Other columns pass through regardless of name. A column is replaced only if it has an output column's name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
