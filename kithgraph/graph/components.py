"""Connected components of the full graph and of each person's ego network."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.graph.triangles import explode_triangle_edges, find_triangles
from kithgraph.operators.adjacency import ENDPOINT_COLUMNS, canonical_endpoints
from kithgraph.operators.lineage import materialize_and_count
from kithgraph.operators.neighbours import Neighbours
from kithgraph.operators.skew import Lookup, with_join_hint

MOVES_PER_STEP = 4


def connected_components(edges: DataFrame, persons: DataFrame) -> DataFrame:
    """Return each person's ``component``, labelled by its smallest id, and ``component_size``.

    ``edges`` has columns ``(person_a, person_b)``; ``persons`` must contain every id exactly once.
    """
    return _compute_components(edges, persons, within=[])


def friend_circles(graph: Neighbours) -> DataFrame:
    """Assign each person's friends to a ``circle``, a connected component among those friends.

    Each triangle contributes an edge to the ego network of the opposite vertex. All ego networks
    are processed together as one graph, so the work for a hub is spread across tasks.
    """
    edges = explode_triangle_edges(find_triangles(graph)).withColumnRenamed(
        "opposite", "owner"
    )
    components = _compute_components(
        edges, graph.edges.toDF("owner", "person"), within=["owner"]
    )
    return components.toDF("person", "friend", "circle", "circle_size")


def _compute_components(
    edges: DataFrame, nodes: DataFrame, within: Sequence[str]
) -> DataFrame:
    roots, row_count = materialize_and_count(find_component_leaders(edges, within))
    component_stats = roots.groupBy(*within, "leader").agg(
        F.min("person").alias("smallest"), F.count("*").alias("size")
    )
    labels = Lookup.of(component_stats).onto(roots, [*within, "leader"])
    return nodes.join(
        with_join_hint(labels, row_count), [*within, "person"], "left"
    ).selectExpr(
        *within,
        "person",
        "coalesce(smallest, person) AS component",
        "coalesce(size, 1) AS component_size",
    )


def find_component_leaders(edges: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Map each non-isolated node to a ``leader`` that uniquely identifies its component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020), merging nodes that share a
    leader. The graph shrinks severalfold per step, so even a path graph takes O(log n) steps.
    Final leaders are then resolved from the last step back to the first.
    """
    levels = []
    edges, edge_count = materialize_and_count(edges.select(*within, *ENDPOINT_COLUMNS))
    while edge_count or not levels:
        leaders, node_count = materialize_and_count(
            _find_local_leaders(edges, within, seed=len(levels))
        )
        levels.append((leaders, node_count))
        for endpoint in ENDPOINT_COLUMNS:
            leader_lookup = Lookup(
                leaders.toDF(*within, endpoint, f"{endpoint}_leader"), node_count
            )
            edges = leader_lookup.onto(edges, [*within, endpoint])
        contracted = edges.select(
            *within, *canonical_endpoints("person_a_leader", "person_b_leader")
        )
        edges, edge_count = materialize_and_count(
            contracted.filter("person_a <> person_b").distinct(), step=len(levels)
        )

    roots, resolved_count = levels.pop()
    for leaders, node_count in reversed(levels):
        root_lookup = Lookup(roots.toDF(*within, "leader", "root"), resolved_count)
        resolved = root_lookup.onto(leaders, [*within, "leader"], "left")
        roots = resolved.selectExpr(
            *within, "person", "coalesce(root, leader) AS leader"
        )
        resolved_count = node_count
    return roots


def _find_local_leaders(
    edges: DataFrame, within: Sequence[str], seed: int
) -> DataFrame:
    """Find each node's local leader by following minimum-hash neighbours for a few hops.

    These walks quickly end in a two-node cycle, whose smaller id becomes the leader.
    """
    symmetrize_expr = (
        "stack(2, person_a, person_b, person_b, person_a) AS (person, neighbour)"
    )
    next_hops, node_count = materialize_and_count(
        edges.selectExpr(*within, symmetrize_expr)
        .groupBy(*within, "person")
        .agg(F.min_by("neighbour", F.xxhash64(F.lit(seed), "neighbour")).alias("next"))
    )
    next_hop_lookup = Lookup(next_hops.toDF(*within, "at", "next"), node_count)
    walks = next_hops
    for _ in range(1, MOVES_PER_STEP):
        walks = next_hop_lookup.onto(
            walks.selectExpr(*within, "person", "next AS at"), [*within, "at"]
        )
    return walks.selectExpr(*within, "person", "least(at, next) AS leader")
