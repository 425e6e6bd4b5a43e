"""Operators that turn a raw text corpus into training data for a language model.

They take a DataFrame of documents with an integer ``doc_id`` and a ``text``, where each ID maps to one text. Unless
documented otherwise, an operator returns every input row with its result columns added, overwriting any input
column of the same name. Null text is treated as an empty string, duplicate rows get the same result, and empty
input produces empty output.

Nothing else in the library imports this subpackage, so it can be left out of a deployment.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy kernels by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
