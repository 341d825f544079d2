"""Text preprocessing for language model training: filtering, deduplication, PII handling, tokenization and sharding.

A documents DataFrame has an integer ``doc_id`` column and a ``text`` column. Unless an operator says otherwise:

- every row is a document, even if its id is null or duplicated;
- null text is treated as empty, and long text is never truncated;
- other columns are ignored regardless of name, and filters pass them through unchanged;
- an empty DataFrame produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
