"""Triangle enumeration and triangle-based cohesion metrics for the friendship graph."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.functions.values import deterministic_rand, coalesce_zero
from kithgraph.operators.adjacency import ENDPOINT_COLUMNS
from kithgraph.operators.lineage import (
    materialize_and_count,
    materialize,
    measured,
    union_all,
)
from kithgraph.operators.neighbours import Neighbours
from kithgraph.operators.ranking import require_positive
from kithgraph.operators.skew import (
    IDS_PER_ROW,
    Lookup,
    with_join_hint,
    repartition_for_fanout,
)


def find_triangles(graph: Neighbours) -> DataFrame:
    """Return each triangle once, as vertex ids ``a < b < c``.

    Each edge is oriented towards its higher-degree endpoint. This bounds the out-degree by
    ``sqrt(2m)`` and leaves hubs with almost no out-edges, so their neighbour pairs are never built.
    """
    edges_with_degrees = graph.with_degree(
        graph.with_degree(graph.edges), "neighbour", "other"
    )
    oriented_edges = edges_with_degrees.filter(
        "degree < other OR (degree = other AND person < neighbour)"
    )
    by_person = repartition_for_fanout(oriented_edges, "person").groupBy("person")
    out_neighbours = materialize(
        by_person.agg(F.collect_list("neighbour").alias("above"))
    )
    neighbour_lookup = Lookup(
        out_neighbours, graph.person_count + graph.edge_count / 2 / IDS_PER_ROW
    )
    return (
        out_neighbours.filter(F.size("above") > 1)
        .withColumn("second", F.explode("above"))
        .transform(neighbour_lookup.named("second", "above_second").onto, "second")
        .withColumn("third", F.explode(F.array_intersect("above", "above_second")))
        .transform(_sort_vertices, "person", "second", "third")
    )


def _sort_vertices(rows: DataFrame, *corners: str) -> DataFrame:
    sorted_ids = rows.select(F.sort_array(F.array(*corners)).alias("ids"))
    return sorted_ids.selectExpr("ids[0] AS a", "ids[1] AS b", "ids[2] AS c")


def explode_triangle_edges(triangles: DataFrame) -> DataFrame:
    """Explode each triangle into three edges, ``person_a < person_b``, with the ``opposite`` vertex."""
    return triangles.selectExpr(
        "stack(3, a, b, c, a, c, b, b, c, a) AS (person_a, person_b, opposite)"
    )


def common_friends(graph: Neighbours) -> DataFrame:
    """Return each friendship once, with its mutual friends sorted ascending in ``shared_ids``."""
    return (
        union_all([graph.once(), explode_triangle_edges(find_triangles(graph))])
        .groupBy(*ENDPOINT_COLUMNS)
        .agg(F.sort_array(F.collect_list("opposite")).alias("shared_ids"))
    )


def clustering_coefficients(graph: Neighbours, persons: DataFrame) -> DataFrame:
    """Return each person's number of ``triangles`` and local clustering ``coefficient``."""
    vertices = find_triangles(graph).select(
        F.explode(F.array("a", "b", "c")).alias("person")
    )
    triangle_counts = vertices.groupBy("person").agg(F.count("*").alias("triangles"))
    return (
        graph.with_degree(persons)
        .join(graph.per_person(triangle_counts), "person", "left")
        .withColumn("triangles", coalesce_zero("triangles"))
        .withColumn(
            "coefficient", F.expr("2 * triangles / greatest(degree * (degree - 1), 1)")
        )
    )


def find_truss_edges(graph: Neighbours, min_support: int = 2) -> DataFrame:
    """Return the largest subgraph whose edges are each in at least ``min_support`` of its triangles.

    ``support`` is computed once and then updated incrementally. Each iteration drops the edges below
    the threshold, finds only their triangles, and decrements the support of the other edges in them.
    """
    require_positive("min_support", min_support)
    has_low_support = F.col("support") < min_support
    edge_support = (
        explode_triangle_edges(find_triangles(graph))
        .groupBy(*ENDPOINT_COLUMNS)
        .agg(F.count("*").alias("support"))
    )
    for iteration in count(1):
        edge_support, metrics = measured(
            edge_support, iteration, weak=F.count_if(has_low_support)
        )
        if not metrics["weak"]:
            return edge_support
        affected_triangles = graph.shared(
            edge_support.filter(has_low_support).select(*ENDPOINT_COLUMNS),
            *ENDPOINT_COLUMNS,
        )
        affected_edges, row_count = materialize_and_count(
            explode_triangle_edges(
                _sort_vertices(
                    affected_triangles, *ENDPOINT_COLUMNS, "neighbour"
                ).distinct()
            )
        )
        # Triangles that lost an edge in an earlier iteration have already been subtracted.
        remaining_edges = _sort_vertices(
            edge_support.join(
                with_join_hint(affected_edges, row_count), ENDPOINT_COLUMNS
            ),
            *ENDPOINT_COLUMNS,
            "opposite",
        )
        removed_triangles = (
            remaining_edges.groupBy("a", "b", "c").count().filter("count = 3")
        )
        decrements = (
            explode_triangle_edges(removed_triangles)
            .groupBy(*ENDPOINT_COLUMNS)
            .agg(F.count("*").alias("lost"))
        )
        edge_support = (
            edge_support.filter(~has_low_support)
            .join(with_join_hint(decrements, row_count), ENDPOINT_COLUMNS, "left")
            .select(
                *ENDPOINT_COLUMNS,
                (F.col("support") - coalesce_zero("lost")).alias("support"),
            )
            .filter("support > 0")
        )


def estimated_transitivity(graph: Neighbours, samples: int = 200_000) -> DataFrame:
    """Return the exact ``wedge_count`` and estimated ``transitivity`` (fraction of closed wedges).

    Each edge is sampled with probability proportional to the number of triangles it could be in. On
    any graph, this samples at most about ``samples`` edges and gives a standard error below
    ``sqrt(transitivity / samples)``. The result is exact with fewer than ``samples`` wedges.
    """
    wedge_count = graph.degrees.select(
        coalesce_zero(F.sum(F.expr("degree * (degree - 1) DIV 2")))
    ).scalar()
    edges = graph.with_degree(
        graph.with_degree(graph.once(), "person_a"), "person_b", "other"
    )
    sampling_rate = F.try_divide(
        samples * (F.least("degree", "other") - 1), wedge_count
    )
    edges = edges.select(
        *ENDPOINT_COLUMNS,
        F.least(coalesce_zero(sampling_rate), F.lit(1.0)).alias("odds"),
    )
    sampled_edges = repartition_for_fanout(
        edges.filter(deterministic_rand(*ENDPOINT_COLUMNS) < F.col("odds"))
    )
    transitivity = F.try_divide(F.least("closed", "wedge_count"), "wedge_count")
    return (
        graph.shared(sampled_edges, *ENDPOINT_COLUMNS)
        .agg(coalesce_zero(F.sum(1 / F.col("odds"))).alias("closed"))
        .withColumn("wedge_count", wedge_count)
        .select("wedge_count", transitivity.alias("transitivity"))
    )
