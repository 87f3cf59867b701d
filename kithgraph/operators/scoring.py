"""Alternatives to scoring candidates by their raw mutual count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.operators.adjacency import (
    PAIR_KEY,
    as_candidate_pairs,
    direct_edges,
    distinct_links,
    symmetrize_edges,
)
from kithgraph.operators.counting import (
    best_by_weight,
    best_candidates,
    smallest_per_count,
)
from kithgraph.operators.evidence import Evidence
from kithgraph.operators.lineage import materialize
from kithgraph.operators.ordering import with_position
from kithgraph.operators.ranking import top_per_group
from kithgraph.operators.recommend import DEFAULT_K
from kithgraph.operators.skew import Lookup


def _outgoing_links(adjacency: DataFrame) -> DataFrame:
    """Return every outgoing link, with ``listed`` indicating whether it is reciprocated."""
    return materialize(
        symmetrize_edges(direct_edges(adjacency)).filter("lists").drop("lists")
    )


def _friend_groups(outgoing: DataFrame) -> DataFrame:
    return outgoing.filter("listed").selectExpr(
        "person AS group", "friend AS candidate"
    )


def by_adamic_adar(adjacency: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Return the top ``k`` by summed ``1 / ln(degree)`` of shared friends, down-weighting hubs.

    Only reciprocated links contribute; anyone the person already lists is excluded. Returns
    ``(person, candidate, shared_count, score, rank)``.
    """
    outgoing = _outgoing_links(adjacency)
    evidence = Evidence.of_groups(
        _friend_groups(outgoing),
        excluded=as_candidate_pairs(outgoing),
        weigh=lambda degree: 1 / F.ln(F.greatest(degree, F.lit(2))),
    )
    return best_by_weight(evidence, k)


def by_jaccard(adjacency: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Return the top ``k`` by Jaccard similarity of friend sets, which normalizes for degree.

    Returns ``(person, candidate, shared_count, score, rank)``. For equal counts, the candidate with
    the lowest degree scores highest. Re-encoding ids in degree order gives it the smallest id, so
    the mutual-count optimizations apply unchanged. Each encoded id holds the person's degree and
    position in the original id order, so pairs are scored and ranked without a join.
    """
    outgoing = _outgoing_links(adjacency)
    degrees = (
        outgoing.filter("listed").groupBy("person").agg(F.count("*").alias("degree"))
    )
    position_lookup = Lookup.of(with_position(degrees, ["person"]))
    stride = position_lookup.rows + 1
    id_mapping = position_lookup.select(
        "person", f"degree * {stride} + position AS number"
    )
    encoded_links = outgoing
    for id_col in ("person", "friend"):
        encoded_links = id_mapping.named(id_col, "number").onto(encoded_links, id_col)
        encoded_links = materialize(
            encoded_links.drop(id_col).withColumnRenamed("number", id_col)
        )
    evidence = Evidence.of_groups(
        _friend_groups(encoded_links), excluded=as_candidate_pairs(encoded_links)
    )
    score = F.expr(
        f"shared_count / (one DIV {stride} + other DIV {stride} - shared_count)"
    )
    counts = smallest_per_count(evidence, k).toDF("one", "other", "shared_count")
    top_pairs = top_per_group(
        counts, ["one"], [score.desc(), F.col("other") % stride], k
    )
    for encoded_col, id_col in [("one", "person"), ("other", "candidate")]:
        top_pairs = id_mapping.named(id_col, encoded_col).onto(
            materialize(top_pairs), encoded_col
        )
    return top_pairs.select(*PAIR_KEY, "shared_count", score.alias("score"), "rank")


def without_hubs(
    adjacency: DataFrame, max_entries: int = 50, k: int = DEFAULT_K
) -> DataFrame:
    """Return the top ``k`` by mutual count over lists with at most ``max_entries`` entries.

    Longer lists are still used to exclude existing links.
    """
    return best_candidates(Evidence.of_rows(adjacency, max_entries), k)


def by_directed_paths(adjacency: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Return the top ``k`` ids to follow by number of directed two-hop paths (``path_count``)."""
    links = materialize(distinct_links(adjacency))
    evidence = Evidence.of_groups(
        links.selectExpr("person AS group", "friend AS candidate"),
        excluded=as_candidate_pairs(links),
        readers=links.selectExpr("friend AS group", "person"),
    )
    return best_candidates(evidence, k).withColumnRenamed("mutual_count", "path_count")


def by_clubs(
    club_members: DataFrame, adjacency: DataFrame, k: int = DEFAULT_K
) -> DataFrame:
    """Return the top ``k`` unlisted ids by ``shared_clubs``. Also covers people with no friends."""
    memberships = club_members.selectExpr(
        "club_id AS group", "person AS candidate"
    ).distinct()
    evidence = Evidence.of_groups(
        materialize(memberships), as_candidate_pairs(direct_edges(adjacency))
    )
    return best_candidates(evidence, k).withColumnRenamed(
        "mutual_count", "shared_clubs"
    )


def by_estimated_count(adjacency: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Return the top ``k`` with the mutual count as ``estimate``, without counting every pair.

    Every list entry contributes. The speedup comes from :mod:`~kithgraph.operators.hubs`, which
    only probes long lists and loses no accuracy: the estimate equals the exact count.
    """
    return best_candidates(Evidence.of_rows(adjacency), k).select(
        *PAIR_KEY, F.col("mutual_count").cast("double").alias("estimate"), "rank"
    )
