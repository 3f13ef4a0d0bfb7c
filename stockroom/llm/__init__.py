"""Operators that turn a text corpus into training data for language models.

A *document* is a row with the columns ``doc_id`` (bigint) and ``text``; some operators also read
``lang`` or ``source``. Unless its docstring says otherwise, an operator

- treats null text as empty and never truncates text;
- processes each duplicate row as it would a single occurrence;
- returns an empty DataFrame with the usual output schema for empty input;
- passes extra columns through, overwriting any that share a name with an output column.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
