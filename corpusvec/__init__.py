"""corpusvec: word statistics and word vectors from n-gram count tables, on Spark.

The library is a set of plain ``Column -> Column`` and ``DataFrame -> DataFrame``
functions that compose into two batch jobs:

* the vocabulary job: 1-gram counts -> normalised words -> weighted counts ->
  relative frequencies -> count band -> ranked, capped vocabulary;
* the word-vector job: 5-gram counts -> skip-gram pairs inside the vocabulary ->
  pair frequencies -> PMI -> symmetric sparse matrix -> truncated SVD -> vectors.

Around them sit the delivery plumbing a data team needs to keep the count tables
trustworthy (TSV ingest with quarantine, redelivery merges, audits), streaming
variants and bounded-memory approximations.
"""

__version__ = "0.1.0"

import sys as _sys

try:
    from pyspark import cloudpickle as _cloudpickle

    # Ship the library's own functions (UDFs, grouped-map functions) to Python
    # workers by value, so executors need no installed copy of the package.
    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, ValueError):
    pass
