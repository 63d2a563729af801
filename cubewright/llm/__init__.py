"""Preparing text corpora for language-model training.

Filters, deduplication, contamination checks, scoring and packing over tables
of documents, web pages and embeddings.
"""

import sys

from cubewright.functions.shipping import ship_by_value

ship_by_value(sys.modules[__name__])
