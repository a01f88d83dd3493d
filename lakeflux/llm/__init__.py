"""Text preprocessing for language model training: filtering, deduplication, mixing and tokenization.

Operators take documents as a DataFrame with an integer `doc_id` and a string `text`. Unless documented otherwise:

- null text is treated as empty, and invalid UTF-8 bytes are treated as U+FFFD;
- each input row produces one output row, even with null or duplicate ids, and empty input produces empty output;
- other columns are ignored, or passed through by filtering operators, regardless of their names;
- texts are processed whole, and each task needs enough memory for a fixed-size batch or for its longest text.

Operators that take a `Workspace` store intermediate tables there, and the returned DataFrames read from it.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
