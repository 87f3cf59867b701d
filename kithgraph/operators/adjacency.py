"""Views of an adjacency table, ``(person, friends)``.

An *edge* is one list entry, including duplicates. A *link* is a distinct edge that is not a
self-loop. A *friendship* is a pair of people who link to each other.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithgraph.functions.values import floor_div, coalesce_zero
from kithgraph.operators.lineage import materialize
from kithgraph.operators.ranking import require_positive, with_rank

LINK_KEY = ["person", "friend"]
PAIR_KEY = ["person", "candidate"]
ENDPOINT_COLUMNS = ["person_a", "person_b"]


def entry_count() -> Column:
    """Count the non-null entries in a row, including duplicates; 0 for a null list."""
    return coalesce_zero(F.array_size(F.array_compact("friends"))).cast("bigint")


def filter_non_null_lists(adjacency: DataFrame) -> DataFrame:
    """Return the rows with a non-null friend list, including empty lists."""
    return adjacency.filter(F.isnotnull("friends"))


def filter_null_lists(adjacency: DataFrame) -> DataFrame:
    """Return the rows with a null friend list."""
    return adjacency.filter(F.isnull("friends"))


def distinct_owners(adjacency: DataFrame) -> DataFrame:
    """Return the distinct persons that have an adjacency row."""
    return adjacency.select("person").distinct()


def all_ids(adjacency: DataFrame) -> DataFrame:
    """Return the distinct ids that own a row or appear in a friend list, as ``person``."""
    friend_ids = direct_edges(adjacency).select(F.col("friend").alias("person"))
    return adjacency.select("person").unionByName(friend_ids).distinct()


def direct_edges(adjacency: DataFrame) -> DataFrame:
    """Return one ``(person, friend)`` row per non-null entry, keeping duplicates and self-loops."""
    entries = adjacency.select("person", F.explode("friends").alias("friend"))
    return entries.filter(F.isnotnull("friend"))


def non_self_edges(adjacency: DataFrame) -> DataFrame:
    """Return the edges without self-loops, keeping duplicates."""
    return direct_edges(adjacency).filter("person <> friend")


def distinct_links(adjacency: DataFrame) -> DataFrame:
    """Return the distinct directed ``(person, friend)`` pairs, excluding self-loops."""
    return non_self_edges(adjacency).distinct()


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Swap ``person`` and ``friend`` in every row."""
    return edges.withColumns({"person": F.col("friend"), "friend": F.col("person")})


def as_candidate_pairs(edges: DataFrame) -> DataFrame:
    """Project ``(person, friend)`` rows to ``(person, candidate)``."""
    return edges.select("person", F.col("friend").alias("candidate"))


def canonical_endpoints(
    src_col: str = "person", dst_col: str = "friend"
) -> list[Column]:
    """Order two id columns canonically: the smaller as ``person_a``, the larger as ``person_b``."""
    return [
        F.least(src_col, dst_col).alias("person_a"),
        F.greatest(src_col, dst_col).alias("person_b"),
    ]


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return ``(person, friend, lists, listed)`` in both directions for each connected pair.

    ``lists`` is true if the person links to the friend, ``listed`` if the reverse link exists. One
    aggregation deduplicates edges and matches directions; a self-join would take three shuffles.
    """
    is_ascending = F.col("person") < F.col("friend")
    pairs = (
        edges.filter("person <> friend")
        .groupBy(*canonical_endpoints())
        .agg(F.max(is_ascending).alias("up"), F.max(~is_ascending).alias("down"))
    )
    return pairs.selectExpr(
        "inline(array("
        "struct(person_a AS person, person_b AS friend, up AS lists, down AS listed), "
        "struct(person_b AS person, person_a AS friend, down AS lists, up AS listed)))"
    )


def mutual_edges(adjacency: DataFrame) -> DataFrame:
    """Return two ``(person, friend)`` rows per friendship, one in each direction."""
    return (
        symmetrize_edges(direct_edges(adjacency))
        .filter("lists AND listed")
        .select(*LINK_KEY)
    )


def paginate_reverse_adjacency(
    adjacency: DataFrame, page_size: int = 1_000
) -> DataFrame:
    """Return ``(person, page, listed_by)``: in-neighbors, ascending, in pages of ``page_size``."""
    require_positive("page_size", page_size)
    ranked = with_rank(
        materialize(reverse_edges(distinct_links(adjacency))), ["person"], ["friend"]
    )
    page = floor_div(F.col("rank") - 1, page_size) + 1
    return ranked.groupBy("person", page.alias("page")).agg(
        F.sort_array(F.collect_list("friend")).alias("listed_by")
    )


def link_counts(edges: DataFrame) -> DataFrame:
    """Count each linked id's outgoing, incoming and mutual links.

    The counts are returned as ``listed_count``, ``listed_by_count`` and ``confirmed_count``.
    """
    return (
        symmetrize_edges(edges)
        .groupBy("person")
        .agg(
            F.count_if("lists").alias("listed_count"),
            F.count_if("listed").alias("listed_by_count"),
            F.count_if(F.col("lists") & F.col("listed")).alias("confirmed_count"),
        )
    )
