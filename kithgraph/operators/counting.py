"""Vote aggregation for :class:`~kithgraph.operators.evidence.Evidence`.

Each person is assigned to one of two routes based on their exact vote count:

* *Gather by person*, for nearly all keys. One shuffle co-locates a person's stripes. Their entries
  are sorted into one bounded array and run-length encoded to get each candidate's count. No pair
  is shuffled, hashed or joined.
* *Aggregate by pair*, for the few hot keys listed by much of the network. Votes are summed by
  ``(person, candidate)`` with map-side partial aggregation, which distributes a hot key across
  the cluster.

Exclusions are encoded as stripes of weight 0, so neither route needs an anti join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithgraph.functions.values import coalesce_zero, rounded_sort_key
from kithgraph.operators.adjacency import PAIR_KEY
from kithgraph.operators.evidence import Evidence
from kithgraph.operators.lineage import measured, union_all
from kithgraph.operators.ordering import num_range_partitions
from kithgraph.operators.ranking import (
    top_k_per_person,
    require_positive,
    top_per_group,
)
from kithgraph.operators.skew import Lookup, repartition_for_fanout
from kithgraph.settings import GATHER_SIZE

# Short runs are measured with fixed-offset lookbacks, medium runs by searching a slice that ends
# with the run. Only the few longer runs need a scan of the whole array.
SHORT_RUN = 4
MEDIUM_RUN = 128
# Cost of one exclusion, in votes: each gathered candidate is compared with all of its person's
# exclusions.
EXCLUSION_LOAD = 25
# Cost of one weighted vote: each is compared with all of its person's repeated candidates.
WEIGHTED_LOAD = 5
# Number of gathered votes that use as much memory as one narrow row.
VOTES_PER_ROW = 4
# Search this many times k votes for the single-vote cutoff. If none is found, nothing is pruned.
CUTOFF_SEARCH = 8
# Weights within this tolerance may tie when compared at eight decimal places.
TIE_TOLERANCE = 1e-7


def pair_counts(evidence: Evidence) -> DataFrame:
    """Return ``(person, candidate, mutual_count, excluded)`` for every pair that has a vote."""
    return union_all(_count_by_route(evidence, evidence.all_stripes()))


def range_partitioned_pair_counts(evidence: Evidence, descending: bool) -> DataFrame:
    """Return :func:`pair_counts`, range-partitioned by person, count and candidate.

    Stripes are range-partitioned by person instead of hash-partitioned, so gathered pairs are
    produced in their target partition. A hot key's pairs are counted first and then distributed
    individually over as many ranges as needed. Range bounds are resampled every time the result
    is computed.
    """
    regular, hot, metrics = _split_by_load(
        evidence, evidence.all_stripes(), F.col("weight")
    )
    regular = evidence.only_wanted(regular)
    range_cols = []
    count = F.col("mutual_count")
    if hot is not None:
        hot_pair_stripes = _count_by_pair(hot).selectExpr(
            "person",
            "mutual_count AS known_count",
            "candidate AS known_candidate",
            "array(candidate) AS entries",
            "explode(if(excluded, array(1, 0), array(1))) AS weight",
        )
        regular = union_all([regular, hot_pair_stripes])
        range_cols = ["known_count", "known_candidate"]
        count = F.coalesce("known_count", count)
    person_order = F.desc("person") if descending else F.asc("person")
    gathered = (
        regular.repartitionByRange(
            num_range_partitions(regular, metrics["entries"]), person_order, *range_cols
        )
        .groupBy("person", *range_cols)
        .agg(_sorted_votes().alias("votes"), _collect_excluded_ids())
    )
    counts = _run_length_encode(gathered, None).select(
        *PAIR_KEY, count.alias("mutual_count"), "excluded"
    )
    return counts.filter("person <> candidate") if evidence.persons_are_ids else counts


def best_candidates(evidence: Evidence, k: int) -> DataFrame:
    """Return each person's top ``k`` candidates as ``(person, candidate, mutual_count, rank)``.

    Candidates are ranked by descending vote count, with ties broken by the smaller id.
    """
    routes = _shortlist_candidates(evidence, k, per_count=False)
    return union_all(top_k_per_person(counts, "mutual_count", k) for counts in routes)


def best_and_excluded(evidence: Evidence, k: int) -> DataFrame:
    """Return ``(person, candidate, mutual_count, excluded)`` for the top ``k`` and excluded pairs.

    An excluded pair may be omitted, but only if ``k`` candidates have at least as many votes.
    """
    require_positive("k", k)
    # Rank each excluded pair in its own group so that it does not displace a candidate.
    rank_group = F.when(F.col("excluded"), F.col("candidate"))
    order = [F.desc("mutual_count"), "candidate"]
    return union_all(
        top_per_group(
            counts.withColumn("heat", rank_group), ["person", "heat"], order, k
        )
        for counts in _count_by_route(evidence, evidence.stripes_for_top(k), k)
    ).drop("heat", "rank")


def best_with_owners(evidence: Evidence, k: int) -> DataFrame:
    """Return :func:`best_candidates` for adjacency rows, plus distinct voting ``owners``, ascending.

    Votes are sorted together with their owners, so no extra shuffle is needed. ``owners`` is null
    for a pair that has a vote from a hub or takes the hot-key route, as the list could be unbounded.
    """
    require_positive("k", k)
    regular, hot = _route_stripes(
        evidence, evidence.stripes_for_top(k), F.col("weight")
    )
    entries_with_owner = F.struct(
        _repeat_entries_by_weight().alias("ids"),
        F.array_repeat("owner", F.size(_repeat_entries_by_weight())).alias("by"),
    )
    vote_lists = F.collect_list(F.when(F.col("weight") > 0, entries_with_owner))
    zipped_votes = F.arrays_zip(
        F.flatten("votes.ids").alias("id"), F.flatten("votes.by").alias("by")
    )
    gathered = (
        _gather_by_person(evidence, regular, vote_lists)
        .withColumn("ballots", F.sort_array(zipped_votes))
        .select("person", "skipped", F.col("ballots.id").alias("votes"), "ballots.by")
    )
    run_owners = F.slice(
        "by", F.col("at") + 2 - F.col("mutual_count"), F.col("mutual_count")
    )
    # Null owners sort first, so checking the first element is enough.
    owners = F.when(
        F.isnotnull(F.get(run_owners, 0)), F.array_distinct(run_owners)
    ).alias("owners")
    routes = [
        _run_length_encode(gathered, k).select(
            *PAIR_KEY, "mutual_count", "excluded", owners
        )
    ]
    if hot is not None:
        routes.append(_count_by_pair(hot))
    eligible_counts = (
        counts.filter("person <> candidate AND NOT excluded") for counts in routes
    )
    top_candidates = union_all(
        top_k_per_person(counts, "mutual_count", k) for counts in eligible_counts
    )
    return top_candidates.drop("excluded")


def smallest_per_count(evidence: Evidence, k: int) -> DataFrame:
    """Return ``(person, candidate, mutual_count)`` with at least the ``k`` smallest ids per count."""
    return union_all(_shortlist_candidates(evidence, k, per_count=True))


def best_by_weight(evidence: Evidence, k: int) -> DataFrame:
    """Return each person's top ``k`` candidates by the sum of their fractional vote weights.

    The output is ``(person, candidate, shared_count, score, rank)``. Scores are compared at eight
    decimal places, with ties broken by the smaller id.
    """
    require_positive("k", k)
    regular, hot = _route_stripes(
        evidence, evidence.stripes_for_top(k), F.lit(WEIGHTED_LOAD)
    )
    agg_exprs = [F.count("*").alias("shared_count"), F.sum("weight").alias("score")]
    routes = [
        _gathered_weights(evidence, regular, k).groupBy(*PAIR_KEY).agg(*agg_exprs)
    ]
    if hot is not None:
        routes.append(
            _aggregate_by_pair(hot, *agg_exprs).filter("NOT excluded").drop("excluded")
        )
    order = [rounded_sort_key("score").desc(), "candidate"]
    eligible_scores = (scores.filter("person <> candidate") for scores in routes)
    return union_all(
        top_per_group(scores, ["person"], order, k) for scores in eligible_scores
    )


def mutual_count_histogram(evidence: Evidence) -> DataFrame:
    """Return pair frequencies as ``(person, mutual_count, excluded, pairs)``, without candidate ids.

    Rows are not unique, so callers must sum ``pairs``.
    """
    stripes, remainder = evidence.stripes_and_remainder()
    enumerated_pairs = union_all(_count_by_route(evidence, stripes)).selectExpr(
        "person", "mutual_count", "excluded", "1L AS pairs"
    )
    if remainder is None:
        return enumerated_pairs
    return enumerated_pairs.unionByName(
        remainder.selectExpr(
            "person", "weight AS mutual_count", "false AS excluded", "pairs"
        )
    )


def _route_stripes(
    evidence: Evidence, stripes: DataFrame, votes_per_entry: Column
) -> tuple[DataFrame, DataFrame | None]:
    """Split stripes and exclusions into regular and hot-key rows (``None`` if no key is hot).

    Regular rows are repartitioned by person into enough tasks for their votes to fit in memory.
    """
    regular, hot, metrics = _split_by_load(evidence, stripes, votes_per_entry)
    return (
        repartition_for_fanout(
            regular, "person", rows=metrics["gathered"] / VOTES_PER_ROW
        ),
        hot,
    )


def _split_by_load(
    evidence: Evidence, stripes: DataFrame, votes_per_entry: Column
) -> tuple[DataFrame, DataFrame | None, dict[str, float]]:
    """Return the :func:`_route_stripes` split before repartitioning, along with load metrics.

    The metrics include the load of the regular keys (``gathered``) and the total ``entries`` count.
    """
    combined = union_all([stripes, evidence.excluded.withColumn("weight", F.lit(0))])
    load_per_entry = F.when(F.col("weight") == 0, EXCLUSION_LOAD).otherwise(
        votes_per_entry
    )
    load = F.size("entries") * load_per_entry.cast("double")
    is_hot = F.col("load") > GATHER_SIZE.of(combined)
    agg_exprs = [F.sum(load).alias("load"), F.sum(F.size("entries")).alias("entries")]
    loads, metrics = measured(
        combined.groupBy("person").agg(*agg_exprs),
        entries=coalesce_zero(F.sum("entries")),
        hot=F.count_if(is_hot),
        gathered=coalesce_zero(F.sum(F.when(~is_hot, F.col("load")))),
    )
    regular, hot = combined, None
    if metrics["hot"]:
        hot_keys = loads.filter(is_hot).select("person")
        regular = Lookup(hot_keys, metrics["hot"]).onto(combined, "person", "left_anti")
        hot = Lookup(evidence.only_wanted(hot_keys), metrics["hot"]).onto(
            combined, "person", "left_semi"
        )
    return regular, hot, metrics


def _shortlist_candidates(
    evidence: Evidence, k: int, per_count: bool
) -> list[DataFrame]:
    require_positive("k", k)
    routes = _count_by_route(evidence, evidence.stripes_for_top(k, per_count), k)
    return [counts.filter("NOT excluded").drop("excluded") for counts in routes]


def _count_by_route(
    evidence: Evidence, stripes: DataFrame, k: int | None = None
) -> list[DataFrame]:
    """Return each route's counts separately, so gathered counts can be ranked without a shuffle."""
    regular, hot = _route_stripes(evidence, stripes, F.col("weight"))
    routes = [_gathered_counts(evidence, regular, k)]
    if hot is not None:
        routes.append(_count_by_pair(hot))
    if evidence.persons_are_ids:
        return [counts.filter("person <> candidate") for counts in routes]
    return routes


def _aggregate_by_pair(stripes: DataFrame, *agg_exprs: Column) -> DataFrame:
    return (
        stripes.select("person", F.explode("entries").alias("candidate"), "weight")
        .groupBy(*PAIR_KEY)
        .agg(*agg_exprs, (F.min("weight") == 0).alias("excluded"))
    )


def _count_by_pair(stripes: DataFrame) -> DataFrame:
    return _aggregate_by_pair(stripes, F.sum("weight").alias("mutual_count")).filter(
        "mutual_count > 0"
    )


def _gather_by_person(
    evidence: Evidence, stripes: DataFrame, votes_agg: Column
) -> DataFrame:
    """Aggregate each person's stripes into ``votes`` and an array of excluded ids, ``skipped``."""
    return evidence.only_wanted(
        stripes.groupBy("person").agg(votes_agg.alias("votes"), _collect_excluded_ids())
    )


def _collect_excluded_ids() -> Column:
    excluded_ids = F.when(F.col("weight") == 0, F.col("entries"))
    return F.flatten(F.collect_list(excluded_ids)).alias("skipped")


def _repeat_entries_by_weight() -> Column:
    """Repeat a stripe's entries ``weight`` times; null for exclusions."""
    weight = F.col("weight")
    entries = F.col("entries")
    repeated = F.flatten(F.array_repeat(entries, weight.cast("int")))
    return F.when(weight == 1, entries).when(weight > 1, repeated)


def _sorted_votes() -> Column:
    return F.sort_array(F.flatten(F.collect_list(_repeat_entries_by_weight())))


def _gathered_counts(
    evidence: Evidence, stripes: DataFrame, k: int | None
) -> DataFrame:
    gathered = _gather_by_person(evidence, stripes, _sorted_votes())
    return _run_length_encode(gathered, k).select(*PAIR_KEY, "mutual_count", "excluded")


def _run_length_encode(gathered: DataFrame, k: int | None) -> DataFrame:
    """Return one row per run of equal ``votes``, with the run's last index in ``at``.

    If ``k`` is given, prune single-vote candidates that cannot reach the top ``k``.
    """
    candidate, index = F.col("candidate"), F.col("at")

    def matches_at(offset: int) -> Column:
        return candidate.eqNullSafe(F.get("votes", index + offset))

    predicate = ~matches_at(1)
    if k is not None:
        # A single-vote candidate cannot outrank k smaller ids; keep one extra for the person's own id.
        smallest_ids = F.array_except(F.slice("votes", 1, CUTOFF_SEARCH * k), "skipped")
        gathered = gathered.withColumn("cutoff", F.get(smallest_ids, k))
        predicate &= (
            F.isnull("cutoff") | (candidate <= F.col("cutoff")) | matches_at(-1)
        )
    lookback_slice = F.slice("votes", index + (2 - MEDIUM_RUN), MEDIUM_RUN)
    run_length = F.coalesce(
        *(F.when(~matches_at(-length), length) for length in range(1, SHORT_RUN + 1)),
        F.when(
            F.get("votes", index - MEDIUM_RUN) != candidate,
            MEDIUM_RUN + 1 - F.array_position(lookback_slice, candidate),
        ),
        index + 2 - F.array_position("votes", candidate),
    )
    is_excluded = F.array_contains("skipped", candidate)
    return (
        gathered.select("*", F.posexplode("votes").alias("at", "candidate"))
        .filter(predicate)
        .withColumns({"mutual_count": run_length, "excluded": is_excluded})
    )


def _gathered_weights(evidence: Evidence, stripes: DataFrame, k: int) -> DataFrame:
    """Return one ``(person, candidate, weight)`` row per vote.

    Single-vote candidates that cannot reach the top ``k`` are pruned.
    """
    weight = F.col("weight")
    candidate = F.col("candidate")
    vote_lists = F.collect_list(F.when(weight > 0, F.struct("weight", "entries")))
    # A single vote cannot outrank k higher-weight votes; keep one extra for the person's own id.
    top_weighted_ids = F.array_except(F.slice("ids", 1, CUTOFF_SEARCH * k), "skipped")
    cutoff_votes = F.filter(
        "votes", lambda vote: F.array_contains(vote["entries"], F.col("last_needed"))
    )
    duplicate_ids = F.filter(
        "in_order", lambda entry, index: entry == F.get("in_order", index + 1)
    )
    return (
        _gather_by_person(evidence, stripes, F.sort_array(vote_lists, asc=False))
        .withColumn("ids", F.flatten("votes.entries"))
        .withColumns(
            {"in_order": F.sort_array("ids"), "last_needed": F.get(top_weighted_ids, k)}
        )
        .withColumns(
            {
                "cutoff": F.get(cutoff_votes, 0)["weight"],
                "repeated": F.array_distinct(duplicate_ids),
            }
        )
        .select("person", "skipped", "cutoff", "repeated", F.inline("votes"))
        .withColumn("candidate", F.explode("entries"))
        .filter(
            (weight >= coalesce_zero("cutoff") - TIE_TOLERANCE)
            | F.array_contains("repeated", candidate)
        )
        .filter(~F.array_contains("skipped", candidate))
        .select(*PAIR_KEY, "weight")
    )
