"""Cleaning of the stored graph and validation of delivered lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.operators.adjacency import mutual_edges
from kithgraph.operators.lineage import union_all
from kithgraph.operators.parsing import is_well_formed
from kithgraph.operators.skew import Lookup, with_row_ids


def _collect_friend_lists(entries: DataFrame) -> DataFrame:
    return entries.groupBy("person").agg(
        F.sort_array(F.collect_set("friend")).alias("friends")
    )


def merge_friend_lists(adjacency: DataFrame) -> DataFrame:
    """Merge each person's rows into one deduplicated friend list, sorted ascending."""
    return _collect_friend_lists(
        adjacency.selectExpr("person", "explode_outer(friends) AS friend")
    )


def build_mutual_lists(adjacency: DataFrame) -> DataFrame:
    """Build one ascending list of reciprocated links per person. The result is symmetric."""
    return _collect_friend_lists(
        union_all([mutual_edges(adjacency), adjacency.select("person")])
    )


def erase_ids(adjacency: DataFrame, erased_ids: DataFrame) -> DataFrame:
    """Drop the rows and list entries of ``erased_ids`` and add an ``erased_entries`` count.

    ``erased_ids`` must be distinct. Null entries are also dropped. Entry order, duplicates and
    null lists are preserved.
    """
    erased_ids = Lookup.of(erased_ids.select("person", F.lit(True).alias("is_erased")))
    retained_rows = with_row_ids(
        erased_ids.onto(adjacency, "person", "left_anti"), "row"
    )
    retained_entry = F.when(
        F.isnull("is_erased") & F.isnotnull("friend"), F.struct("place", "friend")
    )
    return (
        retained_rows.select(
            "row",
            "person",
            F.isnotnull("friends").alias("has_list"),
            F.posexplode_outer("friends").alias("place", "friend"),
        )
        .transform(erased_ids.named("friend", "is_erased").onto, "friend", "left")
        .groupBy("row", "person", "has_list")
        .agg(
            F.sort_array(F.collect_list(retained_entry))["friend"].alias("kept"),
            F.count("is_erased").alias("erased_entries"),
        )
        .selectExpr("person", "if(has_list, kept, null) AS friends", "erased_entries")
    )


def validate_deliveries(updates: DataFrame) -> DataFrame:
    """Compute counts per delivery and mark it ``accepted`` if all its lines are well-formed.

    ``updates`` must hold distinct, classified lines.
    """
    is_malformed = ~is_well_formed()
    return (
        updates.groupBy("delivery_id")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(is_malformed).alias("malformed_count"),
            F.min(F.when(is_malformed, F.col("update_id"))).alias("first_bad_update"),
            F.count_distinct(F.when(~is_malformed, F.col("person"))).alias(
                "person_count"
            ),
        )
        .withColumn("accepted", F.col("malformed_count") == 0)
    )
