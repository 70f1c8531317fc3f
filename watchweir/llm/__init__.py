"""Text corpus preprocessing for language model training.

=====================  ========================================================================
``quality``            Quality scoring with random-indexing word vectors and a small network
``toxicity``           Toxicity scoring with sparse FTRL-proximal logistic regression
``jaccard``            Shingle-based Jaccard self-join with Bayesian candidate pruning
``substrings``         Substring deduplication with Rabin-Karp rolling hashes
``line_templates``     Boilerplate line removal with a log-template tree
``decontamination``    Benchmark contamination detection with an Aho-Corasick automaton
``credentials``        Secret scanning and classification by repository and owner counts
``mixing``             Upsampling and downsampling of sources to target weights
``sharding``           Consistent hashing with a permutation-based lookup table
``inner_products``     Exact top-k search by inner product
``queries``            Queries that apply each operator to its stored table
=====================  ========================================================================

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Operators that return the
corpus preserve every row and pass other columns through unchanged, regardless of their names. A
column is overwritten only if it has the same name as an output column. Rows that share a ``doc_id``
are treated as the same document.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
