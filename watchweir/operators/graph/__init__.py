"""Graph algorithms on edge DataFrames with non-null ``src`` and ``dst`` columns.

They run to completion regardless of path length and checkpoint every iteration to the shared
checkpoint directory.
"""

from watchweir.operators.graph.arrivals import earliest_arrivals
from watchweir.operators.graph.components import connected_components
from watchweir.operators.graph.cycles import strong_components
from watchweir.operators.graph.ranks import pagerank

__all__ = ["connected_components", "earliest_arrivals", "pagerank", "strong_components"]
