"""Audits of the stored graph: data quality, hubs, degree distribution and city connectedness."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kithgraph.functions.values import normalize_text
from kithgraph.operators.adjacency import (
    LINK_KEY,
    direct_edges,
    entry_count,
    mutual_edges,
    link_counts,
    distinct_owners,
    symmetrize_edges,
)
from kithgraph.operators.lineage import union_all
from kithgraph.operators.ranking import top_overall
from kithgraph.operators.reports import totals_as_rows
from kithgraph.operators.skew import Lookup, prepare_lookup, text_width


def list_defects(adjacency: DataFrame) -> DataFrame:
    """Return ``(defect, occurrences)`` for nine defects that silently distort mutual-friend counts."""
    entries = F.array_compact("friends")
    per_distinct_row = (
        adjacency.groupBy("person", "friends")
        .agg(F.count("*").alias("copies"))
        .select(
            "copies",
            F.array_size("friends").alias("length"),
            F.array_size(entries).alias("filled"),
            F.array_size(F.array_distinct(entries)).alias("different"),
            F.array_size(F.array_remove(entries, F.col("person"))).alias("others"),
        )
    )
    owner_rows = adjacency.selectExpr("person", "friends IS NULL AS blank")
    entry_rows = direct_edges(adjacency).selectExpr(
        "friend AS person", "friend <> person AS linked"
    )
    per_id = (
        union_all([owner_rows, entry_rows])
        .groupBy("person")
        .agg(
            F.count("blank").alias("rows"),
            (F.max("blank") & F.max("linked")).alias("at_odds"),
        )
    )
    per_link = symmetrize_edges(direct_edges(adjacency)).selectExpr(
        "lists AND NOT listed AS one_way"
    )
    defect_exprs = {
        "repeated_persons": "count_if(rows > 1)",
        "copied_rows": "sum(copies - 1)",
        "empty_lists": "sum(copies) FILTER (WHERE length = 0)",
        "null_entries": "sum(copies * (length - filled))",
        "self_entries": "sum(copies * (filled - others))",
        "repeated_entries": "sum(copies * (filled - different))",
        "one_way_links": "count_if(one_way)",
        "ids_without_row": "count_if(rows = 0)",
        "friendless_but_listed": "count_if(at_odds)",
    }
    stats = union_all([per_distinct_row, per_id, per_link])
    totals = {defect: F.expr(sql_expr) for defect, sql_expr in defect_exprs.items()}
    return totals_as_rows(stats, totals, "defect", "occurrences")


def one_way_links(adjacency: DataFrame) -> DataFrame:
    """Return the unreciprocated links with a ``reason``: no_row, no_links or not_returned."""
    has_links = F.exists("friends", lambda friend: friend != F.col("person"))
    owner_stats = adjacency.groupBy(F.col("person").alias("friend")).agg(
        F.count_if(has_links).alias("linking_rows")
    )
    reason = (
        F.when(F.isnull("linking_rows"), "no_row")
        .when(F.col("linking_rows") == 0, "no_links")
        .otherwise("not_returned")
    )
    return (
        symmetrize_edges(direct_edges(adjacency))
        .filter("lists AND NOT listed")
        .transform(Lookup.of(owner_stats).onto, "friend", "left")
        .select(*LINK_KEY, reason.alias("reason"))
    )


def hub_workload(adjacency: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the ``top_n`` owners by pairs generated (``pair_work``) and their share of the total."""
    lengths = adjacency.select("person", entry_count().alias("entries"))
    pair_work = F.sum(F.col("entries") * (F.col("entries") - 1)).alias("pair_work")
    workload = lengths.groupBy("person").agg(
        F.count("*").alias("list_rows"),
        F.sum("entries").alias("entry_count"),
        pair_work,
    )
    total = lengths.select(pair_work).scalar()
    shares = workload.withColumn("work_share", F.try_divide("pair_work", total))
    return top_overall(shares, [F.desc("pair_work"), "person"], top_n)


def degree_distribution(adjacency: DataFrame) -> DataFrame:
    """Count ids per ``out``, ``in`` and ``mutual`` degree, with the share at or above that degree.

    The windows run over distinct degrees, of which there are at most ``sqrt(2m)`` for ``m`` links.
    """
    degrees = link_counts(direct_edges(adjacency)).join(
        distinct_owners(adjacency), "person", "full"
    )
    histogram = (
        degrees.fillna(0)
        .toDF("person", "out", "in", "mutual")
        .unpivot([], ["out", "in", "mutual"], "direction", "degree")
        .groupBy("direction", "degree")
        .agg(F.count("*").alias("id_count"))
    )
    direction_window = Window.partitionBy("direction")
    cumulative_count = F.sum("id_count").over(
        direction_window.orderBy(F.desc("degree"))
    )
    return histogram.withColumn(
        "share_at_least", cumulative_count / F.sum("id_count").over(direction_window)
    )


def city_connectedness(adjacency: DataFrame, members: DataFrame) -> DataFrame:
    """Count the friendships per city pair and their share of that pair's possible friendships."""
    member_cities = members.select(
        "person", normalize_text("city").alias("city")
    ).filter(F.isnotnull("city"))
    city_sizes = member_cities.groupBy("city").agg(
        F.count("*").cast("double").alias("size")
    )
    member_cities = Lookup.of(member_cities, text_width("city"))
    city_sizes = prepare_lookup(city_sizes, text_width("city"))
    possible_pairs = F.expr(
        "if(city_a = city_b, size_a * (size_a - 1) / 2, size_a * size_b)"
    )
    return (
        mutual_edges(adjacency)
        .filter("person < friend")
        .transform(member_cities.named("person", "one").onto, "person")
        .transform(member_cities.named("friend", "other").onto, "friend")
        .selectExpr("least(one, other) AS city_a", "greatest(one, other) AS city_b")
        .groupBy("city_a", "city_b")
        .agg(F.count("*").alias("friendships"))
        .join(city_sizes.toDF("city_a", "size_a"), "city_a")
        .join(city_sizes.toDF("city_b", "size_b"), "city_b")
        .withColumn("connectedness", F.col("friendships") / possible_pairs)
        .select("city_a", "city_b", "friendships", "connectedness")
    )
