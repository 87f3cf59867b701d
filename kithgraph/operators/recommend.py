"""The main job and its steps: recommend the unlisted ids that share the most lists with a person.

``mutual_count(p, c)`` sums, over all rows, the occurrences of ``p`` in the list times those of
``c``. The list owner is ignored and the graph is not symmetrized. ``c`` is a
*candidate* of ``p`` if the count is positive and none of ``p``'s own lists contains ``c``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.operators.adjacency import (
    ENDPOINT_COLUMNS,
    PAIR_KEY,
    as_candidate_pairs,
    direct_edges,
    canonical_endpoints,
    filter_null_lists,
    reverse_edges,
)
from kithgraph.operators.counting import (
    best_candidates,
    pair_counts,
    range_partitioned_pair_counts,
)
from kithgraph.operators.evidence import Evidence
from kithgraph.operators.lineage import materialize_and_count, write_compact_table
from kithgraph.operators.ranking import top_k_per_person, require_positive, with_rank
from kithgraph.operators.skew import repartition_for_fanout
from kithgraph.settings import BROADCAST_ROWS, CHUNK_SIZE

DEFAULT_K = 10
# A hash table cannot spill, so its rows are weighted more heavily when sizing partitions.
HASHED_ROW_WEIGHT = 8


def second_degree_pairs(adjacency: DataFrame) -> DataFrame:
    """Return ``(via, person, candidate)`` for each ordered pair of distinct ids in ``via``'s lists.

    Intended for inspection only; counts are not derived from it. Long lists are split into blocks
    to distribute pair generation across tasks.
    """
    chunk_size = CHUNK_SIZE.of(adjacency)
    chunk_starts = F.sequence(F.lit(1), F.size("friends"), F.lit(chunk_size))
    blocks = (
        adjacency.filter(F.size("friends") > 1)
        .withColumn("down", F.explode(chunk_starts))
        .withColumn("across", F.explode(chunk_starts))
        .select(
            F.col("person").alias("via"),
            F.slice("friends", F.col("down"), chunk_size).alias("persons"),
            F.slice("friends", F.col("across"), chunk_size).alias("candidates"),
        )
    )
    return (
        repartition_for_fanout(blocks)
        .withColumn("person", F.explode("persons"))
        .select("via", "person", F.explode("candidates").alias("candidate"))
        .filter("person <> candidate")
    )


def mutual_counts(adjacency: DataFrame) -> DataFrame:
    """Return ``(person, candidate, mutual_count, already_listed)`` for pairs that share a list."""
    return pair_counts(Evidence.of_rows(adjacency)).withColumnRenamed(
        "excluded", "already_listed"
    )


def scored_candidates(adjacency: DataFrame, sort_order: str | None = None) -> DataFrame:
    """Return ``(person, candidate, mutual_count)`` for every candidate of every person.

    ``sort_order`` range-partitions the result so that a later sort needs no shuffle: by person
    for ``person_count``, or by candidate for ``strength``.
    """
    if sort_order is None:
        return (
            mutual_counts(adjacency).filter("NOT already_listed").drop("already_listed")
        )
    if sort_order not in ("person_count", "strength"):
        raise ValueError(
            f"unknown order {sort_order!r}; choose from strength, person_count"
        )
    evidence = Evidence.of_rows(adjacency)
    if sort_order == "person_count":
        counts = range_partitioned_pair_counts(evidence, descending=True)
    else:
        # Counts are symmetric, so compute them per candidate with the exclusions reversed.
        reversed_pairs = as_candidate_pairs(reverse_edges(direct_edges(adjacency)))
        counts = range_partitioned_pair_counts(
            evidence.excluding_only(reversed_pairs), descending=False
        )
        counts = counts.withColumns(
            {"person": F.col("candidate"), "candidate": F.col("person")}
        )
    return counts.filter("NOT excluded").drop("excluded")


def exclude_existing(scores: DataFrame, edges: DataFrame) -> DataFrame:
    """Drop scored pairs that have a person-to-candidate edge. Reverse edges are ignored."""
    existing_pairs, row_count = materialize_and_count(
        as_candidate_pairs(edges).distinct()
    )
    if row_count <= BROADCAST_ROWS.of(existing_pairs):
        return scores.join(F.broadcast(existing_pairs), PAIR_KEY, "left_anti")
    # Each task hashes a bounded partition of the edges, which avoids sorting the much larger side.
    build_side = repartition_for_fanout(
        existing_pairs, *PAIR_KEY, rows=HASHED_ROW_WEIGHT * row_count
    )
    return scores.join(build_side.hint("shuffle_hash"), PAIR_KEY, "left_anti")


def rank_candidates(scores: DataFrame) -> DataFrame:
    """Add a per-person ``rank``, ordered by descending count and then ascending candidate id."""
    materialized, row_count = write_compact_table(scores)
    return with_rank(
        materialized, ["person"], [F.desc("mutual_count"), "candidate"], row_count
    )


def top_k(scores: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Return each person's top ``k`` scored candidates, ranked. Ties beyond ``k`` are dropped."""
    return top_k_per_person(scores, "mutual_count", k)


def top_candidates(adjacency: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Return ``(person, candidate, mutual_count, rank)``, pruning pairs outside the top ``k``."""
    require_positive("k", k)
    return best_candidates(Evidence.of_rows(adjacency), k)


def collect_recommendations(ranked: DataFrame) -> DataFrame:
    """Return ``(person, recommendations)``, collecting candidates into an array in rank order."""
    sorted_by_rank = F.sort_array(F.collect_list(F.struct("rank", "candidate")))
    return ranked.groupBy("person").agg(
        sorted_by_rank["candidate"].alias("recommendations")
    )


def append_friendless(recommendations: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Add a row with null ``recommendations`` for every adjacency row that has no list."""
    return recommendations.unionByName(
        filter_null_lists(adjacency).select("person"), allowMissingColumns=True
    )


def recommend(adjacency: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Return ``(person, recommendations)`` for each id with a candidate and each friendless row.

    A person with friends but no candidates gets no row. A friendless person who appears in other
    lists can get two rows.
    """
    return append_friendless(
        collect_recommendations(top_candidates(adjacency, k)), adjacency
    )


def reciprocal_pairs(ranked: DataFrame) -> DataFrame:
    """Return pairs in which each id is among the other's ranked candidates, with both ranks."""
    is_person_a = F.col("person") < F.col("candidate")
    return (
        ranked.groupBy(*canonical_endpoints(*PAIR_KEY))
        .agg(
            F.max("mutual_count").alias("mutual_count"),
            F.max(F.when(is_person_a, F.col("rank"))).alias("rank_for_a"),
            F.max(F.when(~is_person_a, F.col("rank"))).alias("rank_for_b"),
        )
        .filter("rank_for_a IS NOT NULL AND rank_for_b IS NOT NULL")
        .select(*ENDPOINT_COLUMNS, "mutual_count", "rank_for_a", "rank_for_b")
    )
