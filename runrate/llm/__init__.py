"""Operators that turn a raw text corpus into training data for language models.

Each operator takes a DataFrame with an integer `doc_id` and a string `text`. Unless documented otherwise:

- null text is treated as an empty string, and text is never truncated;
- rows with a null `doc_id` are dropped, since results could not reference them;
- other columns are ignored, regardless of their names;
- empty input produces an empty result with the usual schema.

Task functions are pickled by value and shipped with the job, so the package need not be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
