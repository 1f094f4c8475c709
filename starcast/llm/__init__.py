"""Text corpus preprocessing for language model training.

Operators take a DataFrame with ``doc_id`` (an integer) and ``text``, and follow these conventions:

- Null texts are treated as empty. Texts are never truncated.
- Other columns are never read, so their names can't collide with an operator's internal columns.
- Operators that process each text independently return one row per input row, regardless of id.
- Operators that compare documents, or parts of a document, need unique ids. They process one
  document per non-null ``doc_id``, as selected by ``corpus.deduplicate_by_id``.
- Duplicate occurrences are ordered by ``doc_id``, then by start position.
- Empty input produces empty output with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
