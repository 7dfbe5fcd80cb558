"""Operators that prepare text for training language models.

Documents are rows with a bigint `doc_id` and a string `text`. Unless an operator documents otherwise:

- null text is treated as empty, and null ids sort last;
- each input row produces one output row, and rows with the same id and text get the same result;
- other columns pass through, except that an output column overwrites an input column with the same name;
- empty input produces an empty table with the usual output schema.

Operators that scan their input more than once expect a materialized table, or at least a deterministic plan.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
