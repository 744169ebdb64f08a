"""Prepare text corpora for language model training: extraction, filtering, deduplication, mixing and encoding.

The operators take DataFrames of documents (``doc_id``, ``text``) or web pages (``page_id``, ``url``, ``html``).
Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
