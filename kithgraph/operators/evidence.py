"""Friend lists mapped to the persons they apply to: the input of every mutual-friend count.

Each member of a list is a *reader* of it, and each entry is a *vote* for a candidate. Votes use the
*stripes* pattern: one ``(person, entries, weight)`` row per reader and list rather than one row per
vote. A list of ``d`` entries then produces ``d`` rows instead of ``d * (d - 1)``. Lists too large
to replicate this way are handled separately in :mod:`~kithgraph.operators.hubs`.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithgraph.functions.values import coalesce_zero
from kithgraph.operators.adjacency import filter_non_null_lists
from kithgraph.operators.hubs import HubAnchors, HubTables
from kithgraph.operators.lineage import materialize_and_count, measured, union_all
from kithgraph.operators.skew import with_join_hint, repartition_for_fanout
from kithgraph.settings import BROADCAST_ROWS, HUB_PAIRS, HUB_SIZE


def _as_stripes(pairs: DataFrame, *extra_cols: str) -> DataFrame:
    entries = F.array_compact(F.array("candidate")).alias("entries")
    return pairs.select("person", entries, *extra_cols)


@dataclass(frozen=True)
class Evidence:
    """The ``stripes`` of non-hub lists, the optional ``hubs``, and the candidates to exclude.

    ``excluded`` is ``(person, entries)``, with any number of rows per person. Self-suggestions are
    excluded too, unless ``person`` holds request ids (``persons_are_ids`` is false). If ``wanted``
    is set, the counting step still has to filter to those persons.
    """

    stripes: DataFrame
    excluded: DataFrame
    hubs: HubTables | None = None
    persons_are_ids: bool = True
    wanted: DataFrame | None = None

    @classmethod
    def of_rows(cls, adjacency: DataFrame, max_entries: int | None = None) -> Self:
        """Build evidence with one list per adjacency row, excluding its entries for its owner.

        Duplicate rows and entries each count. Rows longer than ``max_entries`` contribute no
        votes. Stripes of non-hub lists also include the list's ``owner``.
        """
        size = F.size("entries")
        is_eligible = F.lit(True) if max_entries is None else size <= max_entries
        is_hub = is_eligible & (size > HUB_SIZE.of(adjacency))
        non_null_entries = F.array_compact("friends").alias("entries")
        lists, metrics = measured(
            repartition_for_fanout(filter_non_null_lists(adjacency)).select(
                "person", non_null_entries
            ),
            hub_pairs=coalesce_zero(F.sum(F.when(is_hub, F.pow(size, 2)))),
        )
        hubs = None
        if metrics["hub_pairs"] > HUB_PAIRS.of(adjacency):
            hubs = HubTables.of_rows(lists.filter(is_hub))
            is_eligible = is_eligible & ~is_hub
        eligible_lists = lists.filter(is_eligible).withColumnRenamed("person", "owner")
        stripes = eligible_lists.selectExpr(
            "explode(entries) AS person", "entries", "1L AS weight", "owner"
        )
        return cls(stripes, lists, hubs)

    @classmethod
    def of_groups(
        cls,
        entries: DataFrame,
        excluded: DataFrame,
        readers: DataFrame | None = None,
        weigh: Callable[[Column], Column] = lambda size: F.lit(1).cast("bigint"),
    ) -> Self:
        """Build evidence from ``(group, candidate)`` rows. ``entries`` is scanned more than once.

        ``excluded`` is ``(person, candidate)``. ``readers`` is ``(group, person)`` and defaults to
        each list's own entries. ``weigh`` maps the size of a list to the positive weight of each
        of its votes.
        """
        memberships = entries.withColumn("person", F.col("candidate"))
        if readers is not None:
            memberships = union_all([entries, readers])
        group_sizes = memberships.groupBy("group").agg(
            F.count("candidate").alias("size"), F.count("person").alias("reader_count")
        )
        hub_groups, metrics = measured(
            group_sizes.filter(F.col("size") > HUB_SIZE.of(entries)),
            hubs=F.count("*"),
            hub_pairs=coalesce_zero(
                F.sum(F.col("size").cast("double") * F.col("reader_count"))
            ),
        )
        hubs = None
        if metrics["hub_pairs"] > HUB_PAIRS.of(entries):
            hub_groups = with_join_hint(hub_groups, metrics["hubs"])
            hubs = HubTables.of_groups(
                hub_groups, entries, readers, weigh(F.col("size"))
            )
            entries = entries.join(hub_groups, "group", "left_anti")
        grouped = repartition_for_fanout(entries, "group").groupBy("group")
        lists, metrics = measured(
            grouped.agg(F.collect_list("candidate").alias("entries")),
            entries=coalesce_zero(F.sum(F.size("entries"))),
        )
        if readers is None:
            reader_lists = lists.withColumn("person", F.explode("entries"))
        else:
            reader_lists = repartition_for_fanout(readers).join(
                with_join_hint(lists, metrics["entries"]), "group"
            )
        stripes = reader_lists.select(
            "person", "entries", weigh(F.size("entries")).alias("weight")
        )
        return cls(stripes, _as_stripes(excluded), hubs)

    def excluding(self, pairs: DataFrame) -> Self:
        """Return a copy with these ``(person, candidate)`` pairs added to the exclusions."""
        return replace(self, excluded=self.excluded.unionByName(_as_stripes(pairs)))

    def excluding_only(self, pairs: DataFrame) -> Self:
        """Return a copy with the exclusions replaced by these ``(person, candidate)`` pairs."""
        return replace(self, excluded=_as_stripes(pairs))

    def for_persons(self, persons: DataFrame) -> Self:
        """Restrict the computation to ``persons``. Their counts match those of a full run."""
        wanted, row_count = materialize_and_count(
            self.only_wanted(persons.select("person").distinct())
        )

        def filter_wanted(df: DataFrame) -> DataFrame:
            return df.join(with_join_hint(wanted, row_count), "person", "left_semi")

        hubs = self.hubs and replace(
            self.hubs, readers=filter_wanted(self.hubs.readers)
        )
        if row_count > BROADCAST_ROWS.of(wanted):
            # Defer the join to avoid an extra shuffle: counting shuffles stripes by person anyway.
            return replace(self, hubs=hubs, wanted=wanted)
        return replace(
            self,
            stripes=filter_wanted(self.stripes),
            excluded=filter_wanted(self.excluded),
            hubs=hubs,
        )

    def only_wanted(self, df: DataFrame) -> DataFrame:
        """Filter ``df``, which has one row per ``person``, to the ``wanted`` persons, if set."""
        if self.wanted is None:
            return df
        return df.join(self.wanted.hint("merge"), "person", "left_semi")

    def all_stripes(self) -> DataFrame:
        """Return all stripes with hubs fully expanded, for results that list every pair."""
        if self.hubs is None:
            return self.stripes
        return union_all([self.stripes, self.hubs.stripes(self.hubs.readers)])

    def stripes_for_top(self, k: int, per_count: bool = False) -> DataFrame:
        """Return all votes for every candidate that could rank in a person's top ``k``.

        With ``per_count``, cover the ``k`` smallest candidate ids for each distinct count.
        """
        if self.hubs is None:
            return self.stripes
        anchors = HubAnchors(self.hubs)
        non_anchor = union_all([self.stripes, *anchors.other_stripes])
        anchor_top = _as_stripes(anchors.heads(self.excluded, k, per_count))
        return union_all(
            [
                non_anchor,
                _as_stripes(
                    anchors.votes_for(union_all([non_anchor, anchor_top])), "weight"
                ),
            ]
        )

    def stripes_and_remainder(self) -> tuple[DataFrame, DataFrame | None]:
        """Return all votes, with anchor-only candidates aggregated into a remainder of counts.

        The remainder is ``(person, weight, pairs)`` and does not count any excluded pair.
        """
        if self.hubs is None:
            return self.stripes, None
        anchors = HubAnchors(self.hubs)
        non_anchor = union_all([self.stripes, *anchors.other_stripes])
        self_pairs = self.hubs.readers.select(
            "person", F.array("person").alias("entries")
        )
        votes = anchors.votes_for(union_all([non_anchor, self.excluded, self_pairs]))
        return union_all([non_anchor, _as_stripes(votes, "weight")]), anchors.remainder(
            votes
        )
