"""Text corpus preprocessing for language model training.

Operators take and return DataFrames. Documents have ``doc_id`` and ``text`` columns; IDs may be null or
duplicated, and null text is treated as empty. Output columns overwrite existing columns of the same name.
"""

from pyspark import cloudpickle

import tillworks

# Pickle the package by value so that it ships with each task and need not be installed on executors.
cloudpickle.register_pickle_by_value(tillworks)
