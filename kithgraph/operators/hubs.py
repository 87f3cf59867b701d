"""Exact vote counts for hubs (very large lists) without generating all of their pairs.

A reader's *anchor* is its largest hub, or a combination of its largest hubs if many readers share
that combination. An anchor is never expanded per reader, because:

* a candidate that also appears in another of the reader's lists can be looked up in the anchor;
* the remaining entries rank in the same order for every reader, so only the first few can reach
  the top ``k``, and the rest can be counted without being enumerated.

This keeps the cost linear even for a list with a third of the network, or several that overlap.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kithgraph.functions.values import coalesce_zero
from kithgraph.operators.adjacency import PAIR_KEY
from kithgraph.operators.lineage import materialize_and_count, materialize, measured
from kithgraph.operators.ranking import first_per_group, join_top_n, top_per_group
from kithgraph.operators.skew import (
    Lookup,
    prepare_lookup,
    with_join_hint,
    sparse_join,
    repartition_for_fanout,
    with_row_ids,
)
from kithgraph.settings import CHUNK_SIZE

# Maximum number of hubs in an anchor. A reader's remaining hubs are fully expanded.
HUBS_PER_ANCHOR = 8
# Ranking a combination of hubs costs about as much as expanding it for this many readers.
MIN_READERS_TO_BREAK_EVEN = 4


def _weighted_count() -> Column:
    return (F.col("weight") * F.col("times")).alias("weight")


@dataclass(frozen=True)
class HubTables:
    """Hub lists in exploded form.

    ``entries`` is ``(hub, size, candidate, times)`` with ``entry_rows`` rows, and ``readers`` is
    ``(hub, size, person, weight)``.
    """

    entries: DataFrame
    entry_rows: int
    readers: DataFrame

    @classmethod
    def of_rows(cls, df: DataFrame) -> Self:
        """Build from large ``entries`` arrays, merging duplicate lists into one weighted hub."""
        distinct_lists = df.groupBy(F.sort_array("entries").alias("entries")).count()
        entries, entry_rows = materialize_and_count(
            with_row_ids(distinct_lists.toDF("entries", "copies"), "hub")
            .withColumn("size", F.size("entries"))
            .select("hub", "size", "copies", F.explode("entries").alias("candidate"))
            .groupBy("hub", "size", "copies", "candidate")
            .agg(F.count("*").alias("times"))
        )
        weight = (F.col("times") * F.col("copies")).alias("weight")
        readers = entries.select(
            "hub", "size", F.col("candidate").alias("person"), weight
        )
        return cls(entries.drop("copies"), entry_rows, readers)

    @classmethod
    def of_groups(
        cls,
        hub_groups: DataFrame,
        entries: DataFrame,
        readers: DataFrame | None,
        weight: Column,
    ) -> Self:
        """Build from ``hub_groups``, ``(group, size)``. ``readers`` defaults to the entries."""

        def count_per_hub(df: DataFrame, id_col: str) -> DataFrame:
            hub_rows = df.join(hub_groups, "group").withColumnRenamed("group", "hub")
            return hub_rows.groupBy("hub", "size", id_col).agg(
                F.count("*").alias("times")
            )

        hub_entries, entry_rows = materialize_and_count(
            count_per_hub(entries, "candidate")
        )
        if readers is None:
            hub_readers = hub_entries.withColumnRenamed("candidate", "person")
        else:
            hub_readers = materialize(count_per_hub(readers, "person"))
        weighted_readers = hub_readers.withColumn(
            "weight", F.col("times") * weight
        ).drop("times")
        return cls(hub_entries, entry_rows, weighted_readers)

    def stripes(self, readers: DataFrame) -> DataFrame:
        """Fully expand the hubs of ``readers`` into stripes, in blocks distributed across tasks."""
        num_blocks = F.ceil(F.col("size") / CHUNK_SIZE.of(readers))
        block = F.pmod(F.xxhash64("candidate"), num_blocks).alias("block")
        entry_blocks = self.entries.groupBy("hub", block, "times").agg(
            F.collect_list("candidate").alias("entries")
        )
        reader_blocks = repartition_for_fanout(readers).withColumn(
            "block", F.explode(F.sequence(F.lit(0), num_blocks - 1))
        )
        return (
            repartition_for_fanout(reader_blocks, "hub", "block")
            .join(entry_blocks.hint("shuffle_hash"), ["hub", "block"])
            .select("person", "entries", _weighted_count())
        )


class HubAnchors:
    """The anchor of each hub reader. ``other_stripes`` holds the stripes of any non-anchor hubs."""

    def __init__(self, hubs: HubTables):
        self._persons, metrics = measured(
            _choose(hubs.readers), parts=coalesce_zero(F.sum(F.size("parts")))
        )
        self._parts = Lookup(
            self._persons.select("person", F.inline("parts")), metrics["parts"]
        )
        self._entries = Lookup(hubs.entries, hubs.entry_rows)
        anchor_hubs = self._persons.select("anchor", F.inline("parts")).distinct()
        self._totals = (
            hubs.entries.join(prepare_lookup(anchor_hubs), "hub")
            .groupBy("anchor", "candidate")
            .agg(F.sum(_weighted_count()).alias("weight"))
        )
        anchor_parts = with_join_hint(self._parts.table, self._parts.rows)
        non_anchor_readers, row_count = materialize_and_count(
            hubs.readers.join(anchor_parts, ["person", "hub"], "left_anti")
        )
        self.other_stripes = [hubs.stripes(non_anchor_readers)] if row_count else []

    def heads(self, excluded: DataFrame, k: int, per_count: bool) -> DataFrame:
        """Return enough top ``(person, candidate)`` anchor pairs to leave ``k`` after exclusions.

        With ``per_count``, return that many of the smallest ids for each count in the anchor.
        """
        exclusion_counts = excluded.groupBy("person").agg(
            F.sum(F.size("entries")).alias("skipped")
        )
        requests = self._persons.join(exclusion_counts, "person", "left").select(
            "person", "anchor", (coalesce_zero("skipped") + (k + 1)).alias("depth")
        )
        join_keys = ["anchor", "weight"] if per_count else ["anchor"]
        if per_count:
            requests = requests.join(self._histograms(), "anchor")
        order_by = [F.desc("weight"), "candidate"]
        return join_top_n(requests, self._totals, join_keys, order_by).select(*PAIR_KEY)

    def votes_for(self, stripes: DataFrame) -> DataFrame:
        """Look up anchor votes, ``(person, candidate, weight)``, for ``(person, entries)`` rows."""
        return materialize(
            stripes.select("person", "entries")
            .transform(sparse_join, self._parts, ["person"])
            .select("person", "hub", "weight", F.explode("entries").alias("candidate"))
            .transform(sparse_join, self._entries, ["hub", "candidate"])
            .select(*PAIR_KEY, "hub", _weighted_count())
            .distinct()
            .drop("hub")
        )

    def remainder(self, votes: DataFrame) -> DataFrame:
        """Count the anchor entries not covered by ``votes``, as ``(person, weight, pairs)``."""
        covered_pairs = votes.groupBy(*PAIR_KEY).agg(
            F.sum("weight").alias("weight"), F.lit(-1).alias("pairs")
        )
        return (
            self._persons.join(self._histograms(), "anchor")
            .select("person", "weight", "pairs")
            .unionByName(covered_pairs.drop("candidate"))
            .groupBy("person", "weight")
            .agg(F.sum("pairs").alias("pairs"))
            .filter("pairs > 0")
        )

    def _histograms(self) -> DataFrame:
        return prepare_lookup(
            self._totals.groupBy("anchor", "weight").agg(F.count("*").alias("pairs"))
        )


def _choose(readers: DataFrame) -> DataFrame:
    """Return ``(person, anchor, parts)``, using as many of the largest hubs as minimizes cost."""
    rank_window = Window.partitionBy("person").orderBy("rank")
    largest_hubs = top_per_group(
        readers, ["person"], [F.desc("size"), "hub"], HUBS_PER_ANCHOR
    )
    options = materialize(
        largest_hubs.select(
            "person",
            F.collect_list(F.struct("hub", "weight")).over(rank_window).alias("parts"),
            F.sum("size").over(rank_window).alias("size"),
        )
    )
    reader_counts = (
        options.groupBy("parts")
        .count()
        .withColumn("anchor", F.monotonically_increasing_id())
    )
    overhead = F.when(F.size("parts") == 1, 0).otherwise(
        MIN_READERS_TO_BREAK_EVEN / F.col("count")
    )
    savings = F.col("size") * (1 - overhead)
    options_with_counts = options.join(
        prepare_lookup(reader_counts, F.size("parts")), "parts"
    )
    best_options = first_per_group(
        options_with_counts, ["person"], [savings.desc(), "size"]
    )
    return best_options.select("person", "anchor", "parts")
