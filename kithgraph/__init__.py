"""Mutual-friend recommendations and social-graph analytics on Spark."""

from kithgraph.operators.neighbours import Neighbours
from kithgraph.operators.parsing import parse_adjacency
from kithgraph.operators.recommend import mutual_counts, recommend, top_candidates
from kithgraph.session import build_session

__version__ = "0.1.0"

__all__ = [
    "Neighbours",
    "build_session",
    "parse_adjacency",
    "recommend",
]
