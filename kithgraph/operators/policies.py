"""Serving policies for the mutual-friend ranking: eligibility, exposure and explanations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kithgraph.functions.values import DAY, normalize_text, coalesce_zero
from kithgraph.operators.adjacency import (
    PAIR_KEY,
    as_candidate_pairs,
    direct_edges,
    link_counts,
    distinct_links,
    reverse_edges,
)
from kithgraph.operators.counting import (
    best_and_excluded,
    best_candidates,
    best_with_owners,
)
from kithgraph.operators.events import distinct_impressions
from kithgraph.operators.evidence import Evidence
from kithgraph.operators.lineage import (
    materialize_and_count,
    materialize,
    write_compact_table,
    union_all,
)
from kithgraph.operators.ranking import (
    top_k_per_person,
    require_positive,
    join_top_n,
    top_per_group,
)
from kithgraph.operators.recommend import DEFAULT_K, top_k
from kithgraph.operators.row_index import RowIndex
from kithgraph.operators.skew import (
    Lookup,
    prepare_lookup,
    split_by_bloom_filter,
    with_join_hint,
    repartition_for_fanout,
    text_width,
    with_row_ids,
)

BACKFILL_SOURCES = ["mutual", "city", "popular"]
EVERYWHERE = ""


def explained(
    adjacency: DataFrame, members: DataFrame, shown: int = 3, k: int = DEFAULT_K
) -> DataFrame:
    """Return the top ``k`` with their *connectors*, the owners of lists that contain both ids.

    Adds ``connector_count``, a ``connectors`` array of the ``shown`` smallest ids, and the display
    name of the first. Most connectors are found while counting. The rest are looked up afterwards,
    and only for pairs in the top ``k``.
    """
    require_positive("shown", shown)
    ranking_cols = [*PAIR_KEY, "mutual_count", "rank"]
    top_pairs, _ = write_compact_table(
        best_with_owners(Evidence.of_rows(adjacency), k).select(
            *ranking_cols,
            F.array_size("owners").cast("bigint").alias("connector_count"),
            F.slice("owners", 1, shown).alias("connectors"),
        )
    )
    unresolved, unresolved_count = materialize_and_count(
        top_pairs.filter(F.isnull("connector_count")).select(*ranking_cols)
    )
    if unresolved_count:
        resolved = materialize(_with_connectors(adjacency, unresolved, shown))
        top_pairs = union_all(
            [top_pairs.filter(F.isnotnull("connector_count")), resolved]
        )
    names = members.selectExpr(
        "person AS first_connector", "display_name AS connector_name"
    )
    return (
        Lookup.of(names, text_width("connector_name"))
        .onto(
            top_pairs.withColumn("first_connector", F.get("connectors", 0)),
            "first_connector",
            "left",
        )
        .drop("first_connector")
    )


def _with_connectors(adjacency: DataFrame, pairs: DataFrame, shown: int) -> DataFrame:
    """Add ``connector_count`` and ``connectors`` to pairs that share any number of lists."""
    index = RowIndex(adjacency, ids=pairs.select(F.explode(F.array(*PAIR_KEY))))
    owners = materialize(
        index.shared_rows(pairs).select(*pairs.columns, "owner").distinct()
    )
    first_connectors = (
        top_per_group(owners.select(*PAIR_KEY, "owner"), PAIR_KEY, ["owner"], shown)
        .groupBy(*PAIR_KEY)
        .agg(F.sort_array(F.collect_list("owner")).alias("connectors"))
    )
    counts = owners.groupBy(*pairs.columns).agg(F.count("*").alias("connector_count"))
    return counts.join(first_connectors.hint("merge"), PAIR_KEY)


def eligible(
    adjacency: DataFrame, members: DataFrame, blocks: DataFrame, k: int = DEFAULT_K
) -> DataFrame:
    """Return the top ``k`` among active members, excluding opt-outs and blocks in either direction.

    Filters are applied before ranking, so ineligible candidates do not take up a slot. Lists with
    an ineligible owner still contribute to the counts.
    """
    active_members = members.filter("account_state = 'active'").selectExpr(
        "person AS candidate", "coalesce(discoverable, true) AS discoverable"
    )
    entries = materialize(
        with_row_ids(adjacency, "group")
        .select("group", F.explode("friends").alias("candidate"))
        .transform(Lookup.of(active_members).onto, "candidate")
    )
    blocked_edges = blocks.selectExpr("person", "blocked AS friend")
    evidence = Evidence.of_groups(
        entries.filter("discoverable").select("group", "candidate"),
        excluded=as_candidate_pairs(
            union_all(
                [direct_edges(adjacency), blocked_edges, reverse_edges(blocked_edges)]
            )
        ),
        readers=entries.selectExpr("group", "candidate AS person"),
    )
    return best_candidates(evidence, k)


def with_backfill(
    adjacency: DataFrame, members: DataFrame, k: int = DEFAULT_K
) -> DataFrame:
    """Return ``k`` suggestions for every member as ``(person, candidate, source, rank)``.

    Slots not filled by mutual friends are backfilled with the most listed members in the person's
    city, then globally. Only members with unfilled slots are joined to those rankings, to a depth
    bounded by ``k`` and their own list size. Other members' rows are not shuffled.
    """
    mutual_candidates = materialize(
        best_candidates(Evidence.of_rows(adjacency).for_persons(members), k)
    )
    pools = materialize(
        members.select("person", "city")
        .join(link_counts(direct_edges(adjacency)), "person", "left")
        .select(
            "person",
            coalesce_zero("listed_by_count").alias("popularity"),
            (coalesce_zero("listed_count") + (k + 1)).alias("depth"),
            F.explode(
                F.array_compact(F.array(normalize_text("city"), F.lit(EVERYWHERE)))
            ).alias("pool"),
        )
    )
    complete_persons = mutual_candidates.filter(F.col("rank") == k).select("person")
    requests = materialize(
        pools.join(complete_persons, "person", "left_anti").drop("popularity")
    )
    fallback = join_top_n(
        requests,
        pools.selectExpr("pool", "person AS candidate", "popularity"),
        ["pool"],
        [F.desc("popularity"), "candidate"],
    ).filter("person <> candidate")
    backfill_persons = requests.select("person")
    partial, complete = split_by_bloom_filter(
        mutual_candidates.select(*PAIR_KEY, F.lit(0).alias("tier"), "rank"),
        backfill_persons,
    )
    existing_pairs, _ = split_by_bloom_filter(
        as_candidate_pairs(direct_edges(adjacency)), backfill_persons
    )
    new_pairs = fallback.join(
        prepare_lookup(existing_pairs.distinct()), PAIR_KEY, "left_anti"
    )
    tier = F.when(F.col("pool") == EVERYWHERE, 2).otherwise(1)
    candidates = union_all(
        [partial, new_pairs.select(*PAIR_KEY, tier.alias("tier"), "rank")]
    )
    deduplicated = candidates.groupBy(*PAIR_KEY).agg(
        F.min("tier").alias("tier"), F.min_by("rank", "tier").alias("place")
    )
    backfilled = top_per_group(deduplicated, ["person"], ["tier", "place"], k)
    source = F.get(F.lit(BACKFILL_SOURCES), F.col("tier")).alias("source")
    return union_all([complete, backfilled]).select(*PAIR_KEY, source, "rank")


def with_fatigue(
    adjacency: DataFrame, impression_log: DataFrame, k: int = DEFAULT_K
) -> DataFrame:
    """Return the top ``k`` by ``mutual_count / (1 + times_shown)``.

    Dismissed and requested suggestions are excluded. Pairs with no impressions keep their usual
    order, so only their top ``k`` is needed. Previously shown pairs are counted in the same pass,
    then ranked together with them.
    """
    impression_stats, row_count = materialize_and_count(
        distinct_impressions(impression_log, "outcome")
        .groupBy(*PAIR_KEY)
        .agg(
            F.count("*").alias("times_shown"),
            F.count_if(F.col("outcome").isin("dismissed", "requested")).alias(
                "answers"
            ),
        )
    )
    counts, _ = write_compact_table(
        best_and_excluded(Evidence.of_rows(adjacency).excluding(impression_stats), k)
    )
    unseen_pairs = counts.filter("NOT excluded")
    ignored_pairs = (
        counts.filter("excluded")
        .join(
            with_join_hint(
                impression_stats.filter("answers = 0").drop("answers"), row_count
            ),
            PAIR_KEY,
        )
        .join(
            as_candidate_pairs(distinct_links(adjacency)).hint("merge"),
            PAIR_KEY,
            "left_anti",
        )
    )
    scores = (
        union_all([unseen_pairs, ignored_pairs])
        .select(
            *PAIR_KEY, "mutual_count", coalesce_zero("times_shown").alias("times_shown")
        )
        .withColumn("score", F.expr("mutual_count / (1 + times_shown)"))
    )
    return top_k_per_person(scores, "score", k)


def limit_exposure(
    adjacency: DataFrame, max_audience: int = 30, k: int = DEFAULT_K
) -> DataFrame:
    """Return the top ``k`` after capping each candidate to its top ``max_audience`` persons.

    Counts are symmetric, so a candidate's audience is its own ranking with exclusions reversed.
    """
    reversed_pairs = as_candidate_pairs(reverse_edges(direct_edges(adjacency)))
    audiences = best_candidates(
        Evidence.of_rows(adjacency).excluding_only(reversed_pairs), max_audience
    )
    scores = audiences.selectExpr(
        "candidate AS person", "person AS candidate", "mutual_count"
    )
    return top_k(scores, k)


def diversify_by_community(
    shortlist: DataFrame, communities: DataFrame, per_turn: int = 3, k: int = DEFAULT_K
) -> DataFrame:
    """Re-rank a shortlist round-robin by candidate community and return the top ``k``.

    Each community contributes at most ``per_turn`` candidates per round. A candidate missing from
    ``communities``, a ``(person, community)`` table, is treated as a singleton community.
    """
    shortlist, row_count = write_compact_table(shortlist)
    community_lookup = Lookup.of(
        communities.selectExpr("person AS candidate", "community")
    )
    rank_in_community = F.row_number().over(
        Window.partitionBy("person", "community").orderBy("rank")
    )
    with_rounds = (
        repartition_for_fanout(
            community_lookup.onto(shortlist, "candidate", "left"),
            "person",
            rows=row_count,
        )
        .withColumn("community", F.coalesce("community", "candidate"))
        .withColumn("turn", F.ceil(rank_in_community / per_turn))
    )
    reranked = top_per_group(with_rounds, ["person"], ["turn", "rank"], k)
    return reranked.select(*PAIR_KEY, "mutual_count", "community", "rank")


def recent_visitors(impression_log: DataFrame, lookback_micros: int = DAY) -> DataFrame:
    """Return persons with an impression less than ``lookback_micros`` before the log's latest."""
    shown_micros = F.unix_micros("shown_at")
    latest_micros = impression_log.select(F.max(shown_micros)).scalar()
    return (
        impression_log.filter(
            F.isnotnull("person") & (shown_micros > latest_micros - lookback_micros)
        )
        .select("person")
        .distinct()
    )
