"""Text corpus preprocessing for language models: extraction, filtering, deduplication and tokenization.

Documents are rows with ``doc_id`` and ``text`` columns. A smaller id means an earlier document, and null
text is treated as empty. See README.md in this directory for the operators and how they scale.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
