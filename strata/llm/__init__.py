"""Operators that prepare text for training language models.

Each module holds one operator with its own general interface and, below it, the
ready-made query that applies the operator to a folder of tables.

Functions of this package travel to the executors inside the plan, so executors need only
the libraries they use, not an installed copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
