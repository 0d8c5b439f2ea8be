"""Text corpus preprocessing for language-model training: cleaning, deduplication, filtering and tokenization.

Operators take a DataFrame with `doc_id` and `text` columns. Unless documented otherwise, they return every input
row, pass other columns through unchanged, and overwrite any input column that shares a name with an output column.
Null text is treated as an empty string, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that this package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
