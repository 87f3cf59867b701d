"""Set-similarity joins on friend lists to detect duplicates, clones and fake account rings.

Both joins use prefix filtering. Two sets that share ``t`` items must share one outside the
``t - 1`` most frequent, so candidate pairs are generated from rare items, not popular accounts.
Each candidate pair is then verified with an exact count; there are no false negatives.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.functions.values import normalize_text
from kithgraph.operators.adjacency import canonical_endpoints
from kithgraph.operators.lineage import materialize
from kithgraph.operators.neighbours import Neighbours
from kithgraph.operators.ranking import with_rank
from kithgraph.operators.skew import Lookup, salted_join

# Prevents floating-point error from rejecting values that are exactly at a threshold.
TOLERANCE = 1e-6


def _rank_by_frequency(items: DataFrame) -> DataFrame:
    """Rank each person's items by descending frequency, dropping items that occur only once."""
    item_counts = (
        items.groupBy("item").agg(F.count("*").alias("holders")).filter("holders > 1")
    )
    shared_items = Lookup.of(item_counts).onto(items, "item")
    return with_rank(shared_items, ["person"], [F.desc("holders"), "item"]).drop(
        "holders"
    )


def find_similar_lists(
    adjacency: DataFrame, min_similarity: float = 0.6, min_links: int = 10
) -> DataFrame:
    """Find pairs of persons whose links have a Jaccard similarity of at least ``min_similarity``.

    Both persons must have at least ``min_links`` links.
    """
    graph = Neighbours.of_links(adjacency)
    rank = F.col("rank") + TOLERANCE
    degree = F.col("degree")
    items = graph.with_degree(graph.edges.toDF("person", "item")).filter(
        degree >= min_links
    )
    probe_prefix = materialize(
        _rank_by_frequency(items).filter(rank >= min_similarity * degree)
    )
    # Minimum overlap of a similar pair, as a fraction of the sum of its set sizes.
    min_overlap_ratio = min_similarity / (1 + min_similarity)
    index_prefix = probe_prefix.filter(
        rank >= 2 * min_overlap_ratio * degree
    ).selectExpr(
        "item", "person AS other", "degree AS other_degree", "rank AS other_rank"
    )
    candidate_pairs = (
        salted_join(probe_prefix, index_prefix, ["item"])
        .filter("other_degree < degree OR (other_degree = degree AND other < person)")
        .withColumn("sizes", degree + F.col("other_degree"))
        .filter(
            F.least("rank", "other_rank") + TOLERANCE
            >= min_overlap_ratio * F.col("sizes")
        )
        .select(*canonical_endpoints("person", "other"), "sizes")
        .distinct()
    )
    return (
        graph.shared_counts(candidate_pairs, "person_a", "person_b")
        .withColumn("similarity", F.expr("shared_count / (sizes - shared_count)"))
        .filter(F.col("similarity") >= min_similarity)
        .drop("sizes")
    )


def find_cloned_accounts(
    adjacency: DataFrame,
    members: DataFrame,
    min_shared_count: int = 3,
    min_overlap_ratio: float = 0.5,
) -> DataFrame:
    """Find newer accounts (``suspect``) with the name and friends of an older one (``original``).

    The accounts must share at least ``min_shared_count`` links, making up at least
    ``min_overlap_ratio`` of the suspect's links.
    """
    graph = Neighbours.of_links(adjacency)
    profiles = members.select(
        "person", normalize_text("display_name").alias("name"), "joined_at"
    )
    profiles = profiles.filter(F.isnotnull("name"))
    # Shuffle name hashes instead of strings; the few remaining pairs are verified by actual name.
    profile_lookup = Lookup.of(profiles.withColumn("name", F.xxhash64("name")))
    items = graph.with_degree(profile_lookup.onto(graph.edges, "person")).select(
        "person", "degree", "joined_at", F.xxhash64("name", "neighbour").alias("item")
    )
    ranked = materialize(_rank_by_frequency(items))
    required_overlap = F.greatest(
        F.lit(min_shared_count), min_overlap_ratio * F.col("degree")
    )
    suspects = ranked.filter(F.col("rank") + TOLERANCE >= required_overlap)
    originals = ranked.selectExpr(
        "item", "person AS original", "joined_at AS original_joined_at"
    )
    candidate_pairs = (
        salted_join(suspects, originals, ["item"])
        .filter("joined_at > original_joined_at")
        .selectExpr("person AS suspect", "original", "degree")
        .distinct()
    )
    names = profiles.select("person", "name")
    return (
        graph.shared_counts(candidate_pairs, "suspect", "original")
        .withColumn("overlap_share", F.col("shared_count") / F.col("degree"))
        .filter(
            (F.col("shared_count") >= min_shared_count)
            & (F.col("overlap_share") >= min_overlap_ratio)
        )
        .join(names.toDF("suspect", "name"), "suspect")
        .join(names.toDF("original", "name"), ["original", "name"])
        .select("suspect", "original", "shared_count", "overlap_share")
    )
