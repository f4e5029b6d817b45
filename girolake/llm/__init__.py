"""Text corpus preprocessing for language model training.

Every operator takes a DataFrame with an integer ``doc_id`` column and a ``text`` column. See
:mod:`girolake.llm.documents` for the shared handling of nulls, duplicate rows and extra columns.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
