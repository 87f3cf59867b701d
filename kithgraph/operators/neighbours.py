"""Per-person neighbour sets, stored as arrays of bounded size.

Neighbours are usually friends, but may be anything with an id, such as the lists a person is in.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithgraph.functions.values import coalesce_zero
from kithgraph.operators.adjacency import ENDPOINT_COLUMNS, mutual_edges, distinct_links
from kithgraph.operators.lineage import (
    materialize_and_count,
    materialize,
    measured,
    write_compact_table,
    union_all,
)
from kithgraph.operators.skew import (
    IDS_PER_ROW,
    Lookup,
    with_join_hint,
    repartition_for_fanout,
    repartition_isolating_hot_keys,
)
from kithgraph.settings import BROADCAST_ROWS, CHUNK_SIZE, GROUP_ROWS

# Longer chains need fewer checkpoints, but extra planning and code generation outweigh the savings.
CHAINED_STEPS = 2


def _neighbourhood() -> Column:
    return F.expr("if(is_first, concat(neighbours, array(person)), neighbours)")


class Neighbours:
    """A materialized graph. Input rows must be unique on the two given id columns.

    ``edges`` is ``(person, neighbour)``; ``degrees`` is ``(person, degree)`` for nonzero degrees.
    """

    def __init__(
        self, edges: DataFrame, person: str = "person", neighbour: str = "friend"
    ):
        self._chunk_size = CHUNK_SIZE.of(edges)
        self._is_large = F.col("degree") > self._chunk_size
        self._is_hot = F.col("degree") > GROUP_ROWS.of(edges)
        renamed_edges = edges.select(person, neighbour).toDF("person", "neighbour")
        self.edges, self.edge_count = materialize_and_count(renamed_edges)
        self._summaries, metrics = measured(
            self.edges.groupBy("person").agg(
                F.count("*").alias("degree"), F.min("neighbour").alias("smallest")
            ),
            persons=F.count("*"),
            hot_persons=F.count_if(self._is_hot),
            large_edges=coalesce_zero(F.sum(F.when(self._is_large, F.col("degree")))),
        )
        self.degrees = self._summaries.select("person", "degree")
        self.person_count = metrics["persons"]
        self._weight = self.person_count + self.edge_count / IDS_PER_ROW
        self._large_edges = metrics["large_edges"]
        self._hot_persons = metrics["hot_persons"]
        self._is_even = not self._hot_persons

    @classmethod
    def of_friendships(cls, adjacency: DataFrame) -> Self:
        """Build the undirected graph of mutual links."""
        return cls(mutual_edges(adjacency))

    @classmethod
    def of_links(cls, adjacency: DataFrame) -> Self:
        """Build the directed graph of distinct links."""
        return cls(distinct_links(adjacency))

    @property
    def chunks(self) -> DataFrame:
        """``(person, degree, neighbours)``, with large sets split by hash into multiple rows."""
        return self._chunks.drop("is_first")

    @property
    def small_sets(self) -> Lookup:
        """A ``(person, neighbours)`` lookup of the sets that fit in a single chunk."""
        return self._packed(self.chunks.filter(~self._is_large).drop("degree"))

    @property
    def hot(self) -> Lookup:
        """A lookup of hot keys: persons whose degree exceeds ``GROUP_ROWS``."""
        return Lookup(
            self.degrees.filter(self._is_hot).select("person"), self._hot_persons
        )

    @property
    def steps_per_job(self) -> int:
        """The number of :meth:`relay` calls that may be chained before materializing the result."""
        return CHAINED_STEPS if self._is_even else 1

    @property
    def fits_broadcast(self) -> bool:
        """Whether the neighbour sets fit within the broadcast threshold."""
        return self._weight <= BROADCAST_ROWS.of(self.edges)

    def once(self) -> DataFrame:
        """Return each edge of an undirected graph once, with ``person_a < person_b``."""
        return self.edges.filter("person < neighbour").toDF(*ENDPOINT_COLUMNS)

    def per_person(self, values: DataFrame, width: float = 1) -> DataFrame:
        """Add a join hint to ``values``, sized at up to ``width`` narrow rows per person."""
        return with_join_hint(values, self.person_count * width)

    def with_degree(
        self, df: DataFrame, id_col: str = "person", name: str = "degree"
    ) -> DataFrame:
        """Add the degree of the id in ``id_col``, or 0 if it has no neighbours."""
        degrees = Lookup(self.degrees.toDF(id_col, name), self.person_count)
        return degrees.onto(df, id_col, "left").withColumn(name, coalesce_zero(name))

    def step(self, messages: DataFrame) -> DataFrame:
        """Copy each row of ``messages`` to all neighbours of its ``person``.

        In the result, ``person`` is the receiver and ``degree`` is the sender's degree.
        """
        return self._fan_out(self._packed(self.chunks).onto(messages, "person"))

    def send(self, values: DataFrame, estimated_rows: float) -> DataFrame:
        """Like :meth:`step`, for ``values`` no larger than ``estimated_rows`` narrow rows."""
        return self._fan_out(
            self.chunks.join(with_join_hint(values, estimated_rows), "person")
        )

    @contextmanager
    def pinned(self) -> Iterator[None]:
        """Cache the graph by person for repeated relays. Lost blocks recover from its checkpoint."""
        try:
            self._by_person.persist().count()
            yield
        finally:
            self._by_person.unpersist()

    def own_circles(self) -> list[DataFrame]:
        """Return ``(person, member)`` rows for each person and their neighbours.

        On an undirected graph this equals a :meth:`relay` of every id, without the shuffle. The
        first DataFrame is partitioned by person; hot keys, if any, are in a second one.
        """
        chunk_dfs = [
            self._by_person,
            *([] if self._is_even else [self._chunks.filter(self._is_hot)]),
        ]
        return [
            df.select("person", F.explode(_neighbourhood()).alias("member"))
            for df in chunk_dfs
        ]

    def relay(
        self, values: DataFrame, width: float = 1, colocate_by: str | None = None
    ) -> DataFrame:
        """Like :meth:`send`, for values grouped by person. Senders also get a copy (``is_own``).

        The graph is co-partitioned with the values by person, so a chain of relays over a
        :meth:`pinned` graph shuffles only messages. A hot key's chunks stay distributed across
        tasks, and its value is joined to them separately. Senders with the same ``colocate_by``
        value are first moved to one partition, so partial aggregation can combine their messages
        to each receiver.
        """
        messages = self._by_person.join(values.hint("shuffle_hash"), "person")
        if colocate_by is not None:
            messages = repartition_for_fanout(
                messages, colocate_by, rows=self.edge_count
            )
        if not self._is_even:
            hot_keys = with_join_hint(
                self.degrees.filter(self._is_hot), self._hot_persons
            )
            hot_values = with_join_hint(
                values.join(hot_keys, "person", "left_semi"), self._hot_persons * width
            )
            messages = messages.unionByName(
                self._chunks.filter(self._is_hot).join(hot_values, "person")
            )
        return (
            messages.withColumn("receiver", F.explode(_neighbourhood()))
            .withColumns(
                {"is_own": F.expr("receiver = person"), "person": F.col("receiver")}
            )
            .drop("neighbours", "is_first", "receiver")
        )

    def iterate(
        self,
        values: DataFrame,
        update: Callable[[DataFrame], DataFrame],
        num_steps: int,
        width: float = 1,
        colocate_by: str | None = None,
    ) -> DataFrame:
        """Relay one row per person and apply ``update`` to the messages, ``num_steps`` times."""
        for step in range(num_steps):
            if step and step % self.steps_per_job == 0:
                values = materialize(values)
            values = update(self.relay(values, width, colocate_by))
        return values

    def by_receiver(self, messages: DataFrame) -> list[DataFrame]:
        """Repartition by person, isolating hot keys, so successive aggregations share a shuffle."""
        return repartition_isolating_hot_keys(
            messages, "person", self.hot, self.edge_count
        )

    def unlinked(self, pairs: DataFrame, left_col: str, right_col: str) -> DataFrame:
        """Filter out self-pairs and pairs with an edge from ``left_col`` to ``right_col``."""
        edges = with_join_hint(self.edges.toDF(left_col, right_col), self.edge_count)
        return pairs.filter(F.col(left_col) != F.col(right_col)).join(
            edges, [left_col, right_col], "left_anti"
        )

    def shared(self, pairs: DataFrame, left_col: str, right_col: str) -> DataFrame:
        """Expand each row of ``pairs`` to one row per common ``neighbour`` of its two ids."""
        return self._compare(
            pairs,
            (left_col, right_col),
            F.explode("_both").alias("neighbour"),
            lambda probes: probes.filter("_shared").drop("_shared"),
        )

    def shared_counts(
        self, pairs: DataFrame, left_col: str, right_col: str
    ) -> DataFrame:
        """Add ``shared_count``, the number of common neighbours. ``pairs`` must be distinct."""
        shared_count = F.count_if("_shared").alias("shared_count")
        return self._compare(
            pairs,
            (left_col, right_col),
            coalesce_zero(F.array_size("_both")).cast("bigint").alias("shared_count"),
            lambda probes: probes.groupBy(*pairs.columns).agg(shared_count),
        )

    def _compare(
        self,
        pairs: DataFrame,
        id_cols: tuple[str, str],
        small_set_expr: Column,
        large_set_transform: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Compare each pair's neighbour sets, handling small and large sets separately.

        Pairs of small sets get ``small_set_expr``; the rest go through :meth:`_intersect` and
        ``large_set_transform``. If the graph is too large to broadcast, the pairs are written once
        and split, so that only those with a large set go through the extra shuffle joins.
        """
        small_pairs, remaining_pairs = (
            (None, pairs) if self._large_edges else (pairs, None)
        )
        if not self.fits_broadcast:
            flagged = pairs
            large_degrees = self.degrees.filter(self._is_large)
            for id_col, flag_col in zip(id_cols, ["_one", "_other"]):
                lookup_df = with_join_hint(
                    large_degrees.toDF(id_col, flag_col),
                    self._large_edges / self._chunk_size,
                )
                flagged = flagged.join(lookup_df, id_col, "left")
            is_small = F.isnull(F.coalesce("_one", "_other")).alias("_small")
            materialized_df, _ = write_compact_table(
                flagged.select(*pairs.columns, is_small)
            )
            small_pairs = materialized_df.filter("_small").drop("_small")
            remaining_pairs = (
                materialized_df.filter("NOT _small").drop("_small")
                if self._large_edges
                else None
            )
        results = (
            []
            if remaining_pairs is None
            else [large_set_transform(self._intersect(remaining_pairs, *id_cols))]
        )
        if small_pairs is not None:
            results.append(
                self._with_sets(small_pairs, *id_cols).select(
                    *pairs.columns, small_set_expr
                )
            )
        return union_all(results)

    @cached_property
    def _by_person(self) -> DataFrame:
        return repartition_for_fanout(self._chunks.filter(~self._is_hot), "person")

    @cached_property
    def _chunks(self) -> DataFrame:
        large_summaries = Lookup(
            self._summaries.filter(self._is_large), self._large_edges / self._chunk_size
        )
        chunk_id = F.pmod(
            F.xxhash64("neighbour"), F.ceil(F.col("degree") / self._chunk_size)
        )
        chunked_edges = large_summaries.onto(self.edges, "person", "left").withColumn(
            "piece", chunk_id
        )
        return materialize(
            repartition_for_fanout(chunked_edges, "person", "piece")
            .groupBy("person", "piece", "degree", "smallest")
            .agg(F.collect_list("neighbour").alias("neighbours"))
            .selectExpr(
                "person",
                "coalesce(degree, size(neighbours)) AS degree",
                "neighbours",
                "smallest IS NULL OR array_contains(neighbours, smallest) AS is_first",
            )
        )

    def _with_sets(self, pairs: DataFrame, left_col: str, right_col: str) -> DataFrame:
        """Add each id's degree and neighbour set (null if large), and the intersection ``_both``."""
        neighbour_sets = self.chunks.filter(~self._is_large).unionByName(
            self.degrees.filter(self._is_large), allowMissingColumns=True
        )
        lookup = self._packed(neighbour_sets)
        return (
            pairs.transform(
                lookup.named(left_col, "_one_degree", "_ones").onto, left_col, "left"
            )
            .transform(
                lookup.named(right_col, "_other_degree", "_others").onto,
                right_col,
                "left",
                pairs,
            )
            .withColumn("_both", F.array_intersect("_ones", "_others"))
        )

    def _intersect(self, pairs: DataFrame, left_col: str, right_col: str) -> DataFrame:
        """Return at least one row per pair, with a ``neighbour`` and a ``_shared`` flag.

        Two small sets are intersected directly. Otherwise the smaller set probes the larger one,
        so a pair with a high-degree account costs no more than any other.
        """
        pairs_with_sets = self._with_sets(pairs, left_col, right_col)
        large_chunks = self.chunks.filter(self._is_large)
        probe_chunks = large_chunks.selectExpr(
            "person AS _smaller", "neighbours AS _chunk"
        )
        members = large_chunks.selectExpr(
            "person AS _larger", "explode(neighbours) AS neighbour", "true AS _found"
        )
        left_is_smaller = coalesce_zero("_one_degree") <= coalesce_zero("_other_degree")
        is_shared = F.isnotnull("neighbour") & (
            F.col("_certain") | F.isnotnull("_found")
        )
        return (
            pairs_with_sets.select(
                *pairs.columns,
                F.when(left_is_smaller, F.col(left_col))
                .otherwise(F.col(right_col))
                .alias("_smaller"),
                F.when(left_is_smaller, F.col(right_col))
                .otherwise(F.col(left_col))
                .alias("_larger"),
                F.isnotnull("_both").alias("_certain"),
                F.coalesce("_both", "_ones", "_others").alias("_ids"),
            )
            .join(
                with_join_hint(probe_chunks, self._large_edges / IDS_PER_ROW),
                "_smaller",
                "left",
            )
            .withColumn("neighbour", F.explode_outer(F.coalesce("_ids", "_chunk")))
            .join(
                with_join_hint(members, self._large_edges),
                ["_larger", "neighbour"],
                "left",
            )
            .select(*pairs.columns, "neighbour", is_shared.alias("_shared"))
        )

    def _packed(self, neighbour_sets: DataFrame) -> Lookup:
        return Lookup(neighbour_sets, self._weight)

    @staticmethod
    def _fan_out(df: DataFrame) -> DataFrame:
        return df.withColumn("person", F.explode("neighbours")).drop("neighbours")
