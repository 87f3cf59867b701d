"""Look up mutual friends for specific pairs without counting all pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.functions.values import coalesce_zero
from kithgraph.operators.adjacency import PAIR_KEY, filter_non_null_lists
from kithgraph.operators.lineage import measured
from kithgraph.operators.neighbours import Neighbours
from kithgraph.operators.skew import (
    split_by_bloom_filter,
    with_join_hint,
    repartition_for_fanout,
)


class RowIndex:
    """Inverted index from each id to the adjacency rows that contain it.

    Pass a single-column ``ids`` DataFrame if only those ids need to be indexed.
    """

    def __init__(self, adjacency: DataFrame, ids: DataFrame | None = None):
        distinct_rows = (
            filter_non_null_lists(adjacency).groupBy("person", "friends").count()
        )
        rows_with_ids = repartition_for_fanout(distinct_rows).selectExpr(
            "monotonically_increasing_id() AS row",
            "person AS owner",
            "count AS copies",
            "array_compact(friends) AS entries",
        )
        duplicate_count = F.size("entries") - F.size(F.array_distinct("entries"))
        rows, metrics = measured(
            rows_with_ids,
            rows=F.count("*"),
            surplus=coalesce_zero(F.sum(duplicate_count)),
        )
        duplicate_entries = (
            rows.filter(duplicate_count > 0)
            .select("row", F.explode("entries").alias("entry"))
            .groupBy("row", "entry")
            .count()
            .filter("count > 1")
        )
        distinct_entries = rows.select(
            "row", F.explode(F.array_distinct("entries")).alias("entry")
        )
        if ids is not None:
            distinct_entries, _ = split_by_bloom_filter(
                distinct_entries, ids.toDF("entry")
            )
        self._holders = Neighbours(distinct_entries, "entry", "row")
        self._rows = with_join_hint(rows.drop("entries"), metrics["rows"])
        self._repeats = with_join_hint(duplicate_entries, metrics["surplus"])

    def shared_rows(self, pairs: DataFrame) -> DataFrame:
        """Join pairs to each distinct ``row`` that contains both ids, adding ``owner, copies``."""
        shared = self._holders.shared(pairs, *PAIR_KEY).withColumnRenamed(
            "neighbour", "row"
        )
        return shared.join(self._rows, "row")

    def mutual_counts(self, pairs: DataFrame) -> DataFrame:
        """Add ``mutual_count`` to the distinct rows of ``pairs``, keeping only positive counts."""
        rows = self.shared_rows(pairs)
        contribution = F.col("copies")
        for id_col in PAIR_KEY:
            rows = rows.join(
                self._repeats.toDF("row", id_col, f"{id_col}_times"),
                ["row", id_col],
                "left",
            )
            contribution *= F.coalesce(f"{id_col}_times", F.lit(1))
        return rows.groupBy(*pairs.columns).agg(
            F.sum(contribution).alias("mutual_count")
        )
