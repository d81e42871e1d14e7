"""Operators that prepare a text corpus for training language models.

Operators read the `doc_id` and `text` columns; a few also read `lang` or `source`. Those that add
columns to their input overwrite any column of the same name, and the others ignore extra columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
