"""Follow-up suggestions: rank a newly added friend's friends for the person who added them."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.functions.values import coalesce_zero
from kithgraph.operators.adjacency import LINK_KEY, PAIR_KEY
from kithgraph.operators.counting import best_candidates
from kithgraph.operators.evidence import Evidence
from kithgraph.operators.lineage import materialize, measured, union_all
from kithgraph.operators.neighbours import Neighbours
from kithgraph.operators.ranking import join_top_n, top_per_group
from kithgraph.operators.skew import prepare_lookup, salted_join, repartition_for_fanout
from kithgraph.settings import CHUNK_SIZE, HUB_SIZE


def follow_up_suggestions(
    add_events: DataFrame, graph: Neighbours, k: int = 3
) -> DataFrame:
    """For each add event, find the friend's top ``k`` neighbours by links shared with the person.

    Returns ``(event_id, candidate, person, shared_count, rank)`` and the event's other columns.
    """
    is_hub = F.col("degree") > HUB_SIZE.of(add_events)
    deduplicated = add_events.groupBy(*LINK_KEY).agg(F.min("event_id").alias("request"))
    requests, metrics = measured(
        graph.with_degree(repartition_for_fanout(deduplicated), "friend"),
        for_hubs=F.count_if(is_hub),
    )
    non_hub_requests = requests.filter(~is_hub).select(*LINK_KEY)
    scored_dfs = []
    if graph.fits_broadcast:
        candidates = _join_links(graph, non_hub_requests, "friend", "candidate")
    else:
        scored_candidates, candidates = _join_on_friend(graph, non_hub_requests)
        scored_dfs.append(scored_candidates)
    if metrics["for_hubs"]:
        candidates = candidates.unionByName(
            _find_hub_candidates(graph, requests.filter(is_hub).drop("degree"), k)
        )
    scored_dfs.append(
        graph.shared_counts(graph.unlinked(candidates, *PAIR_KEY), *PAIR_KEY)
    )
    top_candidates = top_per_group(
        union_all(scored_dfs), LINK_KEY, [F.desc("shared_count"), "candidate"], k
    )
    return add_events.join(prepare_lookup(top_candidates), LINK_KEY)


def _join_on_friend(
    graph: Neighbours, requests: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return pairs where both neighbour sets are small, with ``shared_count``, and the rest unscored.

    A person's set is shuffled once per request and a candidate's once per friend, not once per pair.
    """
    entries = _join_links(
        graph, requests.select("friend").distinct(), "friend", "candidate"
    )
    entries = materialize(graph.with_degree(materialize(entries), "candidate"))
    requests_with_degree = materialize(graph.with_degree(requests))
    is_small = F.col("degree") <= CHUNK_SIZE.of(requests)
    small_requests, small_entries = (
        df.filter(is_small).drop("degree") for df in (requests_with_degree, entries)
    )
    person_sets = graph.small_sets.named("person", "own").onto(
        small_requests, "person", "left"
    )
    candidate_sets = graph.small_sets.named("candidate", "theirs").onto(
        small_entries, "candidate", "left"
    )
    shared_count = coalesce_zero(F.array_size(F.array_intersect("own", "theirs"))).cast(
        "bigint"
    )
    scored_candidates = (
        salted_join(
            person_sets, candidate_sets, ["friend"], by=["person"], like=small_requests
        )
        .filter(
            "person <> candidate AND (own IS NULL OR NOT array_contains(own, candidate))"
        )
        .select(*LINK_KEY, "candidate", shared_count.alias("shared_count"))
    )
    unscored_dfs = [
        _join_links(
            graph,
            requests_with_degree.filter(~is_small).select(*LINK_KEY),
            "friend",
            "candidate",
        ),
        salted_join(
            small_requests, entries.filter(~is_small).drop("degree"), ["friend"]
        ),
    ]
    return scored_candidates, union_all(unscored_dfs)


def _join_links(
    graph: Neighbours, df: DataFrame, id_col: str, output_col: str
) -> DataFrame:
    """Expand each row of ``df`` to one row per neighbour of ``id_col``, added as ``output_col``."""
    keyed_df = df.select(F.struct("*").alias("row"), F.col(id_col).alias("person"))
    return graph.step(keyed_df).select("row.*", F.col("person").alias(output_col))


def _find_hub_candidates(graph: Neighbours, requests: DataFrame, k: int) -> DataFrame:
    """Find the hub entries that could rank in the top ``k``, without scanning the hub per request.

    The hub's entries are grouped once by link target, and each request looks up the groups for its
    person's links. The hub's smallest ids cover the entries that have no links in common.
    """
    entries = _join_links(
        graph, requests.select("friend").distinct(), "friend", "candidate"
    )
    entries = materialize(repartition_for_fanout(entries))
    group_key = F.struct("friend", "target").alias("group")
    person_links = materialize(_join_links(graph, requests, "person", "target"))
    excluded = person_links.select("request", "target").union(
        requests.select("request", "person")
    )
    evidence = Evidence.of_groups(
        materialize(
            _join_links(graph, entries, "candidate", "target").select(
                group_key, "candidate"
            )
        ),
        excluded=excluded.toDF(*PAIR_KEY),
        readers=person_links.select(group_key, F.col("request").alias("person")),
    )
    top_candidates = best_candidates(replace(evidence, persons_are_ids=False), k)
    matched = top_candidates.selectExpr("person AS request", "candidate").join(
        requests.hint("merge"), "request"
    )
    requests_with_depth = graph.with_degree(requests).withColumn(
        "depth", F.col("degree") + (k + 1)
    )
    fallback = join_top_n(requests_with_depth, entries, ["friend"], ["candidate"])
    return (
        matched.select(*LINK_KEY, "candidate")
        .union(fallback.select(*LINK_KEY, "candidate"))
        .distinct()
    )
