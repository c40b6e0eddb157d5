"""Text preprocessing for LLM training: filtering, deduplication, tokenization and archives.

Documents are rows with an integer ``doc_id`` and a ``text``. Throughout the package, null text is
treated as empty, long text is never truncated, and an empty input produces an empty result.
Other columns are ignored or passed through; any that share an output column's name are replaced.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
