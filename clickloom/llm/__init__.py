"""Operators that turn a raw text corpus into training data for language models.

Each module implements one operator as DataFrame functions, and ``queries`` applies them to the
tables of a data folder. Documents have ``doc_id`` and ``text`` columns. Unless a docstring says
otherwise:

* null text is treated as an empty string, and text is never truncated;
* ids may be null or duplicated, and every row gets its own result;
* other columns pass through, but an output column replaces an input column of the same name;
* an empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
