"""Greedy weighted matching: at most one partner per person, highest-weight pairs first."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.operators.adjacency import ENDPOINT_COLUMNS
from kithgraph.operators.lineage import (
    UnionAccumulator,
    materialize_and_count,
    materialize,
)
from kithgraph.operators.ranking import first_per_group
from kithgraph.operators.skew import with_join_hint


def greedy_matching(pairs: DataFrame) -> DataFrame:
    """Compute a greedy matching over ``(person_a, person_b, mutual_count)`` pairs.

    Pairs are ranked by count descending, then by id. A pair that ranks first for both endpoints
    would also be chosen by the sequential algorithm, so each iteration matches all such pairs.
    """
    columns = [*ENDPOINT_COLUMNS, "mutual_count"]
    order = [F.desc("mutual_count"), *ENDPOINT_COLUMNS]
    exploded_endpoints = F.explode(F.array(*ENDPOINT_COLUMNS))
    candidates = materialize(pairs.select(*columns))
    matches = UnionAccumulator()
    while True:
        best_pairs = first_per_group(
            candidates.withColumn("person", exploded_endpoints), ["person"], order
        )
        new_matches, match_count = materialize_and_count(
            best_pairs.groupBy(*columns).count().filter("count = 2").drop("count")
        )
        matches.add(new_matches)
        matched_ids = with_join_hint(
            new_matches.select(exploded_endpoints), 2 * match_count
        )
        for endpoint in ENDPOINT_COLUMNS:
            candidates = candidates.join(
                matched_ids.toDF(endpoint), endpoint, "left_anti"
            )
        candidates, remaining_count = materialize_and_count(candidates)
        if not remaining_count:
            return matches.rows()
