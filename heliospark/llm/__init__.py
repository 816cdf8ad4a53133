"""Operators that prepare a corpus of documents for training language models.

They take a DataFrame with ``doc_id`` and ``text`` columns. Null text is treated as an empty string.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so it need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
