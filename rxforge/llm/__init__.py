"""Operators that turn a web crawl into training data for language models.

A corpus is a DataFrame with an integer `doc_id` column and a `text` column. Operators that annotate
rows preserve all input columns, overwriting only those that share a name with an output column.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so it need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
