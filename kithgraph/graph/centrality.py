"""Centrality measures: PageRank and k-core decomposition."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kithgraph.functions.values import coalesce_zero
from kithgraph.operators.lineage import (
    UnionAccumulator,
    materialize_and_count,
    measured,
    union_all,
)
from kithgraph.operators.neighbours import Neighbours
from kithgraph.operators.skew import with_join_hint
from kithgraph.settings import num_partitions


def page_rank(
    graph: Neighbours, ids: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return PageRank as ``(person, score)``. ``ids`` must be distinct and cover all endpoints.

    Each iteration propagates a ``damping`` fraction of every score along the edges. The remainder,
    plus the full score of dangling nodes, is redistributed uniformly, so the scores sum to 1.

    Only each node's inflow is stored; the teleport term is a single scalar. The graph is never
    reshuffled: an iteration shuffles only the partial sums, keyed by destination node.
    """
    ids, node_count = materialize_and_count(ids.select("person"))
    inflows = ids.withColumn("inflow", F.lit(0.0))
    teleport = 1 / max(node_count, 1)
    contribution = F.when(F.col("is_own"), 0.0).otherwise(
        damping * F.col("score") / F.col("degree")
    )
    with graph.pinned():
        for _ in range(iterations):
            scores = inflows.select(
                "person", (F.col("inflow") + teleport).alias("score")
            )
            inflows, metrics = measured(
                graph.relay(scores)
                .groupBy("person")
                .agg(F.sum(contribution).alias("inflow")),
                flowing=coalesce_zero(F.sum("inflow")),
            )
            teleport = (1 - metrics["flowing"]) / max(node_count, 1)
    scored = ids.join(with_join_hint(inflows, node_count), "person", "left")
    return scored.select("person", (coalesce_zero("inflow") + teleport).alias("score"))


def core_numbers(graph: Neighbours, persons: DataFrame) -> DataFrame:
    """Return each person's ``core_number``, the largest k for which they belong to a k-core.

    Each node's estimate starts at its degree and is updated to the h-index of its neighbours'
    estimates until convergence (Lü et al., 2016). Nodes keep a histogram of those estimates, so
    only nodes whose estimate decreased send messages, and only their neighbours recompute.

    A decrease cannot lower other estimates below its new value. Nodes at or below the lowest newly
    decreased estimate, ``floor``, have therefore converged and are excluded from later iterations.
    """
    core = F.col("core")
    has_decreased = F.col("core") < F.col("before")
    neighbour_degrees = graph.chunks.selectExpr(
        "explode(neighbours) AS person", "degree AS level"
    )
    own_degrees = graph.degrees.toDF("person", "before")
    state = _compute_h_indexes(
        union_all([neighbour_degrees.withColumn("friends", F.lit(1)), own_degrees])
    )
    converged = UnionAccumulator()
    while True:
        state, metrics = measured(
            state,
            floor=F.min(F.when(has_decreased, core)),
            fallen=F.count_if(has_decreased),
            notified=F.sum(F.when(has_decreased, F.col("friends"))),
        )
        if not metrics["fallen"]:
            converged.add(state.select("person", "core"))
            cores = persons.join(graph.per_person(converged.rows()), "person", "left")
            return cores.select("person", coalesce_zero("core").alias("core_number"))
        converged.add(state.filter(core <= metrics["floor"]).select("person", "core"))
        remaining = state.filter(core > metrics["floor"]).withColumn("before", core)

        messages = graph.send(
            state.filter(has_decreased).select("person", "before", "core"),
            metrics["fallen"],
        )
        recipients = with_join_hint(messages.select("person"), metrics["notified"])
        active = remaining.join(recipients, "person", "left_semi")
        histograms = [
            messages.selectExpr(
                "person", "stack(2, before, -1, core, 1) AS (level, friends)"
            ),
            active.select("person", "before", F.inline("tally")),
        ]
        inactive = remaining.join(recipients, "person", "left_anti")
        state = inactive.coalesce(num_partitions(state)).unionByName(
            _compute_h_indexes(union_all(histograms))
        )


def _compute_h_indexes(histograms: DataFrame) -> DataFrame:
    """Compute h-index ``core`` from ``friends`` per ``level`` for nodes with a ``before`` value."""
    # The window spans a node's distinct levels, at most sqrt(2m), rather than all its neighbours.
    cumulative_count = F.sum("friends").over(
        Window.partitionBy("person").orderBy(F.desc("level"))
    )
    histogram_entry = F.when(F.col("friends") > 0, F.struct("level", "friends"))
    return (
        histograms.groupBy("person", coalesce_zero("level").alias("level"))
        .agg(F.sum("friends").alias("friends"), F.max("before").alias("before"))
        .withColumn("at_least", cumulative_count)
        .groupBy("person")
        .agg(
            F.max(F.least("level", "at_least")).alias("core"),
            F.max("before").alias("before"),
            F.sum("friends").alias("friends"),
            F.collect_list(histogram_entry).alias("tally"),
        )
        .filter(F.isnotnull("before"))
    )
