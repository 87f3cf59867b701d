"""Tests for graph algorithms on topologies rare in social networks: chains, stars and cliques."""

import itertools
import random
import re

import numpy as np
import pytest

from kithgraph.graph import (
    centrality,
    communities,
    components,
    distances,
    triangles,
)
from kithgraph.operators import lineage
from kithgraph.operators.adjacency import distinct_owners
from kithgraph.operators.neighbours import Neighbours
from kithgraph.sources.tables import read_table
from tests.support import make_df, tuples, make_undirected_adjacency


def make_graph(spark, edges):
    adjacency_df = make_undirected_adjacency(spark, edges)
    return Neighbours.of_friendships(adjacency_df), distinct_owners(adjacency_df)


def test_long_chain_is_one_connected_component(spark):
    edges_df = spark.range(2_999).selectExpr("id AS person_a", "id + 1 AS person_b")
    result_df = components.connected_components(
        edges_df, spark.range(3_001).toDF("person")
    )
    assert tuples(result_df) == [
        *((person, 0, 3_000) for person in range(3_000)),
        (3_000, 3_000, 1),
    ]


def test_nearest_source_on_chain_breaks_ties_by_id(spark, monkeypatch):
    monkeypatch.setattr(lineage, "FRAMES_PER_WRITTEN_TABLE", 3)
    graph, persons_df = make_graph(spark, [*itertools.pairwise(range(15)), (20, 21)])
    result_df = distances.nearest_source(
        graph, make_df(spark, [(0,), (14,)], "person long"), persons_df
    )
    expected_chain = [(p, min(p, 14 - p), 0 if p <= 7 else 14) for p in range(15)]
    assert tuples(result_df) == [*expected_chain, (20, None, None), (21, None, None)]


def test_core_numbers_of_clique_with_attached_chain(spark):
    edges = [*itertools.combinations(range(4), 2), *itertools.pairwise(range(3, 12))]
    cores_df = centrality.core_numbers(*make_graph(spark, edges))
    assert tuples(cores_df) == [
        (person, 3 if person < 4 else 1) for person in range(12)
    ]


def test_finds_triangles_in_large_star_without_enumerating_leaf_pairs(spark):
    graph, _ = make_graph(
        spark, [*((0, leaf) for leaf in range(1, 60_000)), (5, 59_999)]
    )
    assert tuples(triangles.find_triangles(graph)) == [(0, 5, 59_999)]


def bridged_cluster_edges():
    rng = random.Random(2)
    cluster_edges = [
        (n, n - n % 150 + rng.randrange(150)) for n in range(600) for _ in range(5)
    ]
    return [(a, b) for a, b in cluster_edges if a != b] + [
        (0, 150),
        (1, 300),
        (2, 450),
        (151, 301),
    ]


def test_node_shared_by_two_cliques_belongs_to_both_communities(spark):
    clique_edges = [
        *itertools.combinations(range(10), 2),
        *itertools.combinations(range(9, 19), 2),
    ]
    graph, persons_df = make_graph(spark, [*clique_edges, (0, 17), (0, 18)])
    communities_df = persons_df.selectExpr(
        "person", "if(person < 10, 0L, 10L) AS community"
    )
    result_df = communities.overlapping_communities(graph, communities_df)
    assert tuples(result_df.filter("NOT is_home")) == [(9, 10, False, 9, 0.5, 10)]


def test_truss_pruning_cascades_to_adjacent_edges(spark):
    triangle_strip = [(n, n + step) for n in range(2, 12) for step in (1, 2)]
    graph, _ = make_graph(
        spark, [*itertools.combinations(range(4), 2), *triangle_strip]
    )
    expected = [(*edge, 2) for edge in itertools.combinations(range(4), 2)]
    assert tuples(triangles.find_truss_edges(graph)) == expected


def test_page_rank_iteration_does_not_shuffle_graph(spark, monkeypatch, capsys):
    def explain_and_measure(df, **aggregates):
        df.explain()
        return lineage.measured(df, **aggregates)

    monkeypatch.setattr(centrality, "measured", explain_and_measure)
    centrality.page_rank(*make_graph(spark, [(1, 2), (2, 3)]), iterations=1)
    join_to_scan_match = re.search(
        r"(?s)HashJoin(.*?)InMemoryTableScan", capsys.readouterr().out
    )
    assert "Exchange" not in join_to_scan_match[1]


def test_sampled_transitivity_is_within_error_bound(spark, medium_dir):
    graph = Neighbours.of_friendships(read_table(spark, medium_dir, "friend_lists"))
    ((wedges, estimate),) = tuples(
        triangles.estimated_transitivity(graph, samples=5_000)
    )
    exact = 3 * triangles.find_triangles(graph).count() / wedges
    assert 0 < abs(estimate - exact) < 3 * (exact / 5_000) ** 0.5
