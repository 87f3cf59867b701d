"""Label propagation and overlapping community detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithgraph.operators.lineage import materialize, measured, union_all
from kithgraph.operators.neighbours import Neighbours
from kithgraph.operators.ranking import first_per_group
from kithgraph.operators.skew import Lookup, split_by_bloom_filter
from kithgraph.settings import GROUP_ROWS


def propagate_labels(
    graph: Neighbours, iterations: int, tie_break: Column
) -> DataFrame:
    """Run synchronous label propagation and return ``(person, community)`` for non-isolated nodes.

    Labels start as node ids. In each iteration, every node adopts the most frequent label among
    itself and its neighbours, with ties going to the lowest ``tie_break``. The graph is undirected.

    On large graphs, once few labels change, only nodes that received a new label are recomputed.
    """

    def select_labels(vote_dfs: list[DataFrame]) -> DataFrame:
        aggregations = [
            F.count("*").alias("count"),
            (~F.max("is_own")).alias("changed"),
        ]
        vote_counts = (
            votes.groupBy("person", "community").agg(*aggregations)
            for votes in vote_dfs
        )
        order = [F.desc("count"), tie_break]
        top_labels = union_all(
            first_per_group(counts, ["person"], order) for counts in vote_counts
        )
        return top_labels.drop("count")

    def update_labels(labels: DataFrame, changed_count: int) -> DataFrame:
        votes = graph.relay(labels).select("person", "community", "is_own")
        estimated_recipients = changed_count * graph.edge_count / graph.person_count
        if graph.fits_broadcast or estimated_recipients > graph.person_count:
            return select_labels(graph.by_receiver(votes))
        active_nodes = materialize(
            graph.relay(labels.filter("changed")).select("person")
        )
        active_votes, _ = split_by_bloom_filter(votes, active_nodes)
        _, unchanged_labels = split_by_bloom_filter(labels, active_nodes)
        return union_all(
            [select_labels(graph.by_receiver(active_votes)), unchanged_labels]
        )

    labels, changed_count = (
        graph.degrees.selectExpr("person", "person AS community"),
        graph.person_count,
    )
    with graph.pinned():
        for step in range(iterations):
            if step == 0:
                initial_vote_exprs = [
                    "person",
                    "member AS community",
                    "member = person AS is_own",
                ]
                new_labels = select_labels(
                    [
                        part.selectExpr(*initial_vote_exprs)
                        for part in graph.own_circles()
                    ]
                )
            else:
                new_labels = update_labels(labels, changed_count)
            labels, metrics = measured(new_labels, changed=F.count_if("changed"))
            changed_count = metrics["changed"]
            if not changed_count:
                break
    return labels.drop("changed")


def assign_neighbourhoods(graph: Neighbours, iterations: int = 3) -> DataFrame:
    """Partition nodes into dense groups of bounded size, returning ``(person, neighbourhood)``."""
    labels = graph.with_degree(propagate_labels(graph, iterations, F.col("community")))
    labels = materialize(labels)
    community_volumes = Lookup.of(
        labels.groupBy("community").agg(F.sum("degree").alias("mass"))
    )
    salt = F.pmod(F.xxhash64("person"), F.ceil(F.col("mass") / GROUP_ROWS.of(labels)))
    neighbourhood_id = F.hash("community", salt).alias("neighbourhood")
    return community_volumes.onto(labels, "community").select(
        "person", neighbourhood_id
    )


def label_communities(
    graph: Neighbours, persons: DataFrame, iterations: int = 10
) -> DataFrame:
    """Return each person's ``community`` and ``community_size``. Ties go to the smallest label."""
    labels = _with_community_sizes(
        propagate_labels(graph, iterations, F.col("community"))
    )
    return persons.join(graph.per_person(labels), "person", "left").selectExpr(
        "person",
        "coalesce(community, person) AS community",
        "coalesce(community_size, 1) AS community_size",
    )


def overlapping_communities(
    graph: Neighbours,
    home_labels: DataFrame,
    min_friends: int = 2,
    min_lift: float = 3.0,
    sufficient_belonging: float = 0.25,
) -> DataFrame:
    """Expand disjoint ``(person, community)`` assignments into overlapping communities.

    Besides their home community, a person joins any community that contains at least
    ``min_friends`` of their friends and ``min_lift`` times the number expected by chance. The lift
    check prevents hubs from joining every community. Large communities cannot reach that lift, so
    containing a ``sufficient_belonging`` fraction of the person's friends also passes the check.

    Returns ``(person, community, is_home, friends_inside, belonging, community_size)``, where
    ``belonging`` is the fraction of the person's friends in the community.
    """
    home_labels = materialize(
        graph.degrees.join(home_labels, "person").select(
            "person", "community", "degree"
        )
    )
    volume_shares = home_labels.groupBy("community").agg(
        (F.sum("degree") / graph.edge_count).alias("share")
    )
    candidates = materialize(
        graph.relay(home_labels.drop("degree"))
        .groupBy("person", "community")
        .agg(
            F.max("is_own").alias("is_home"),
            F.count_if(~F.col("is_own")).alias("friends_inside"),
        )
        .filter(F.col("is_home") | (F.col("friends_inside") >= min_friends))
    )
    meets_threshold = F.col("belonging") >= F.least(
        min_lift * F.col("share"), F.lit(sufficient_belonging)
    )
    memberships = materialize(
        graph.with_degree(candidates)
        .withColumn("belonging", F.col("friends_inside") / F.col("degree"))
        .transform(Lookup.of(volume_shares).onto, "community", like=candidates)
        .filter(F.col("is_home") | meets_threshold)
    )
    return _with_community_sizes(memberships).select(
        "person",
        "community",
        "is_home",
        "friends_inside",
        "belonging",
        "community_size",
    )


def _with_community_sizes(memberships: DataFrame) -> DataFrame:
    sizes = memberships.groupBy("community").agg(F.count("*").alias("community_size"))
    return Lookup.of(sizes).onto(memberships, "community")
