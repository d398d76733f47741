"""Text preprocessing for LLM training: filtering, deduplication, tokenization and file formats.

Document operators require ``doc_id`` and ``text`` columns and handle edge cases consistently:

- Null text is treated as an empty string, and long text is never truncated.
- Every input row gets a result, including duplicates. Rows with the same ``doc_id`` but different
  text are evaluated separately. When keeping the first document, a null ``doc_id`` sorts last.
- Other columns are ignored regardless of name; filters pass them through unchanged.
- Empty input produces an empty result with the usual schema.

Intermediate tables are written to ``spark.checkpoint.dir``, so losing an executor only requires
rerunning its active tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
