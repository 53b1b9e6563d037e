"""Operators that turn harvested documents into training data for language models.

They take DataFrames with an integer ``doc_id`` and a UTF-8 ``text``. Other columns pass through
unchanged unless an operator overwrites them with an output column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
