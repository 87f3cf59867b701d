"""Modularity-based community detection with a parallel Louvain method (Blondel et al., 2008).

All nodes pick their best neighbouring community in parallel, but only a random subset moves;
otherwise neighbours could swap communities indefinitely. Once the remaining gain is small, each
community is contracted to one node of a smaller weighted graph and the process repeats.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from itertools import count
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.functions.values import deterministic_rand, coalesce_zero
from kithgraph.graph.communities import propagate_labels
from kithgraph.operators.lineage import (
    materialize,
    measured,
    write_scratch_table,
    union_all,
)
from kithgraph.operators.neighbours import Neighbours
from kithgraph.operators.skew import (
    Lookup,
    with_join_hint,
    repartition_isolating_hot_keys,
)
from kithgraph.settings import BROADCAST_ROWS, GROUP_ROWS

MOVE_FRACTION = 0.7
# A step stalls if it gains less than this fraction of the minimum gain. Steps that lower modularity
# are rolled back, fewer nodes move after each stall, and MAX_STALLED_STEPS stalls end the level.
MIN_GAIN_FRACTION = 0.1
MAX_STALLED_STEPS = 4
# Gains within this tolerance are ties. The current community wins; other ties break randomly.
TIE_TOLERANCE = 1e-9
# Volume barely matters while communities are small, so cheaper label propagation works as well.
WARM_UP_STEPS = 5
# Warm-up communities with more than this share of the total volume are reset to singletons.
MAX_WARM_UP_SHARE = 0.05


@dataclass(frozen=True)
class _Level:
    """A weighted graph whose nodes are the communities of the previous level.

    ``edges`` is ``(person, neighbour, weight, volume)`` in both directions, including self-loops,
    where ``volume`` is the weighted degree of ``person``. ``start`` is the initial assignment,
    ``(person, volume, community)``. ``hot`` holds the hot keys: nodes with too many edges for a
    single group.
    """

    edges: DataFrame
    start: DataFrame
    node_count: int
    edge_count: int
    hot: Lookup
    total: float

    @contextmanager
    def pinned(self) -> Iterator[None]:
        """Lazily cache the edges partitioned by neighbour to avoid reshuffling them each step."""
        cached = self._by_neighbour[0].persist()
        try:
            yield
        finally:
            cached.unpersist()

    def settle(self, min_gain: float) -> tuple[DataFrame, bool]:
        """Run local moves; return the best ``(person, community)`` and whether modularity rose."""
        candidate = self.start
        best_modularity = -1.0
        stalled_steps = 0
        for step in count(1):
            scored, metrics = measured(
                self._judge(candidate),
                step,
                modularity=F.sum("quality"),
                prospect=F.sum("prospect"),
            )
            gain = metrics["modularity"] - best_modularity
            if gain > TIE_TOLERANCE:
                best = scored
                best_modularity = metrics["modularity"]
                improved = step > 1
                # Use a lower threshold for a level's first move, as it also enables the next level.
                gain_threshold = min_gain if improved else min_gain / 2
                has_converged = metrics["prospect"] <= gain_threshold * abs(
                    best_modularity
                )
            if (
                gain
                <= MIN_GAIN_FRACTION * min_gain * abs(best_modularity) + TIE_TOLERANCE
            ):
                stalled_steps += 1
            if has_converged or stalled_steps == MAX_STALLED_STEPS:
                return best.select("person", "community"), improved
            should_move = deterministic_rand(F.lit(step), "person") < MOVE_FRACTION / (
                1 + stalled_steps
            )
            next_community = F.when(should_move, F.col("target")).otherwise(
                F.col("community")
            )
            candidate = best.select(
                "person", "volume", next_community.alias("community")
            )

    def contracted(self, assignments: DataFrame) -> Self:
        """Build the next level by contracting each community in ``assignments`` to one node."""
        labelled_edges = self._heard(assignments.toDF("neighbour", "other"))
        source_labels = assignments.toDF("person", "own")
        if self._fits_broadcast:
            community_edges = labelled_edges.join(F.broadcast(source_labels), "person")
        else:
            community_edges = self._joined(
                self._parted(labelled_edges, "person"), source_labels, "person"
            )
        grouped_edges = community_edges.groupBy(
            F.col("own").alias("person"), F.col("other").alias("neighbour")
        )
        edges = write_scratch_table(grouped_edges.agg(F.sum("weight").alias("weight")))
        is_hot = F.col("size") > GROUP_ROWS.of(edges)
        aggregations = [F.sum("weight").alias("volume"), F.count("*").alias("size")]
        node_stats, metrics = measured(
            edges.groupBy("person").agg(*aggregations),
            nodes=F.count("*"),
            edges=coalesce_zero(F.sum("size")),
            hot=F.count_if(is_hot),
        )
        nodes = node_stats.drop("size")
        hot_keys = Lookup(node_stats.filter(is_hot).select("person"), metrics["hot"])
        edges = materialize(Lookup(nodes, metrics["nodes"]).onto(edges, "person"))
        initial_assignments = nodes.withColumn("community", F.col("person"))
        return _Level(
            edges,
            initial_assignments,
            metrics["nodes"],
            metrics["edges"],
            hot_keys,
            self.total,
        )

    @property
    def _fits_broadcast(self) -> bool:
        return self.node_count <= BROADCAST_ROWS.of(self.edges)

    @cached_property
    def _by_neighbour(self) -> list[DataFrame]:
        return self._parted(self.edges, "neighbour")

    def _parted(self, df: DataFrame, partition_key: str) -> list[DataFrame]:
        return repartition_isolating_hot_keys(
            df, partition_key, self.hot, self.edge_count
        )

    def _joined(
        self, splits: list[DataFrame], node_values: DataFrame, join_key: str
    ) -> DataFrame:
        """Join ``node_values`` to the regular and hot-key ``splits`` on ``join_key``."""
        hot_keys = with_join_hint(self.hot.table.toDF(join_key), self.hot.rows)
        hot_values = with_join_hint(
            node_values.join(hot_keys, join_key, "left_semi"), self.hot.rows
        )
        build_sides = [node_values.hint("shuffle_hash"), hot_values]
        return union_all(
            split.join(build_side, join_key)
            for split, build_side in zip(splits, build_sides)
        )

    def _heard(self, node_values: DataFrame) -> DataFrame:
        """Join the edges to ``node_values`` on ``neighbour``."""
        if self._fits_broadcast:
            return self.edges.join(F.broadcast(node_values), "neighbour")
        return self._joined(self._by_neighbour, node_values, "neighbour")

    def _judge(self, assignments: DataFrame) -> DataFrame:
        """Add each node's best ``target`` community, modularity contribution and potential gain."""
        nodes = _with_community_volume(assignments)
        neighbour_labels = nodes.selectExpr("person AS neighbour", "community", "mass")
        labelled_edges = self._heard(neighbour_labels).withColumn(
            "is_loop", F.expr("person = neighbour")
        )
        messages = union_all(
            [labelled_edges.drop("neighbour"), nodes.withColumn("is_own", F.lit(True))]
        )
        if self.edge_count <= BROADCAST_ROWS.of(messages):
            return self._best_moves(messages)
        return union_all(map(self._best_moves, self._parted(messages, "person")))

    def _best_moves(self, messages: DataFrame) -> DataFrame:
        is_loop = F.col("is_loop")
        is_own = F.col("is_own")
        candidates = messages.groupBy("person", "community").agg(
            coalesce_zero(F.sum(F.when(~is_loop, F.col("weight")))).alias("weight"),
            coalesce_zero(F.sum(F.when(is_loop, F.col("weight")))).alias("loop"),
            (F.max("volume") / self.total).alias("part"),
            *(F.max(name).alias(name) for name in ("volume", "mass", "is_own")),
        )
        stay_gain = F.when(
            is_own, F.expr("weight - part * (mass - volume)") + TIE_TOLERANCE
        )
        move_gain = F.expr("weight - part * mass") + TIE_TOLERANCE * deterministic_rand(
            "person", "community"
        )
        gain = F.coalesce(stay_gain, move_gain)
        modularity_term = F.when(
            is_own, F.expr("weight + loop - part * mass") / self.total
        )
        return candidates.groupBy("person").agg(
            F.max("volume").alias("volume"),
            F.max(F.when(is_own, F.col("community"))).alias("community"),
            F.max_by("community", gain).alias("target"),
            F.max(modularity_term).alias("quality"),
            (2 * (F.max(gain) - F.max(stay_gain)) / self.total).alias("prospect"),
        )


def modularity_communities(
    graph: Neighbours, persons: DataFrame, min_gain: float = 0.05
) -> DataFrame:
    """Return each person's Louvain ``community``, labelled by its smallest id.

    A level ends when the total potential gain of all single-node moves falls below ``min_gain``
    times the current modularity.
    """
    members = graph.degrees.selectExpr("person", "person AS node")
    level = first_level = _build_first_level(graph)
    while level.node_count:
        with level.pinned():
            assignments, improved = level.settle(min_gain)
            if not improved and level is not first_level:
                break
            community_lookup = Lookup(
                assignments.toDF("node", "community"), level.node_count
            )
            reassigned = community_lookup.onto(members, "node")
            members = materialize(reassigned.selectExpr("person", "community AS node"))
            level = level.contracted(assignments)
    label_lookup = Lookup.of(
        members.groupBy("node").agg(F.min("person").alias("smallest"))
    )
    labelled = persons.join(
        graph.per_person(label_lookup.onto(members, "node")), "person", "left"
    )
    return labelled.selectExpr("person", "coalesce(smallest, person) AS community")


def _with_community_volume(assignments: DataFrame) -> DataFrame:
    community_volumes = assignments.groupBy("community").agg(
        F.sum("volume").alias("mass")
    )
    return Lookup.of(community_volumes).onto(assignments, "community")


def _build_first_level(graph: Neighbours) -> _Level:
    edges = graph.chunks.selectExpr(
        "person", "explode(neighbours) AS neighbour", "1L AS weight", "degree AS volume"
    )
    labels = propagate_labels(
        graph, WARM_UP_STEPS, tie_break=F.xxhash64("person", "community")
    )
    is_oversized = F.col("mass") > MAX_WARM_UP_SHARE * graph.edge_count
    community = F.when(is_oversized, F.xxhash64("person")).otherwise(F.col("community"))
    warm_start = _with_community_volume(graph.with_degree(labels, name="volume"))
    initial_assignments = materialize(
        warm_start.select("person", "volume", community.alias("community"))
    )
    edge_count = graph.edge_count
    return _Level(
        edges,
        initial_assignments,
        graph.person_count,
        edge_count,
        graph.hot,
        float(edge_count),
    )
