"""Turn a raw text corpus into training data: filter, deduplicate, scan, tokenize and pack it.

Nothing else in the library depends on this subpackage. Operators that add columns preserve all rows
and all other columns, and overwrite any input column with the same name as an output column.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
