"""Prepare text corpora for language-model training: scans, filters, deduplication, mixing and sharding.

Operators read a ``text`` column, plus an integer ``doc_id`` if they compare documents. Unless documented
otherwise, they pass all other columns through, and added columns overwrite existing ones of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle executor-side helpers by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
