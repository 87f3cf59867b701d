"""Tests for the separation profile on skewed graphs, where a few people account for most pairs."""

import itertools

import pytest

from kithgraph.graph.distances import separation_profile
from kithgraph.operators.neighbours import Neighbours
from tests.support import tuples, make_undirected_adjacency


def collect_separation_profile(spark, edges):
    graph = Neighbours.of_friendships(make_undirected_adjacency(spark, edges))
    return [pair_count for _, pair_count in tuples(separation_profile(graph, 3))]


def test_small_graph_counts_are_exact(spark):
    edges = [
        *((0, leaf) for leaf in range(1, 240)),
        *itertools.pairwise(range(300, 304)),
    ]
    assert collect_separation_profile(spark, edges) == [
        2 * 239 + 6,
        240 * 239 + 10,
        240 * 239 + 12,
    ]


def test_estimate_includes_small_star_among_isolated_edges(spark):
    isolated_edges = [(n, n + 1) for n in range(1_000, 21_000, 2)]
    actual = collect_separation_profile(
        spark, [*((0, leaf) for leaf in range(1, 150)), *isolated_edges]
    )
    assert actual == pytest.approx([20_298, 42_350, 42_350], rel=0.15)
