"""Tests that diversification computes its shortlist once and does not re-propagate converged labels."""

from pyspark.sql import functions as F

from kithgraph.graph.communities import propagate_labels
from kithgraph.operators.neighbours import Neighbours
from kithgraph.operators.policies import diversify_by_community
from tests.shuffles import large_table_session, shuffled
from tests.support import make_df, tuples


def test_shortlist_is_computed_once(spark):
    session = large_table_session(spark)
    udf_calls = session.sparkContext.accumulator(0)
    counting_udf = F.udf(lambda value: udf_calls.add(1) or value, "bigint")
    ranked_df = session.range(1, 9, 1, 1).selectExpr(
        "0L AS person", "1L AS mutual_count", "id AS rank"
    )
    communities_df = session.range(200).selectExpr(
        "id AS person", "id DIV 6 AS community"
    )
    result_df = diversify_by_community(
        ranked_df.withColumn("candidate", counting_udf("rank")),
        communities_df,
        per_turn=2,
        k=5,
    )
    assert tuples(result_df.select("rank", "candidate")) == list(
        enumerate([1, 2, 6, 7, 3], 1)
    )
    assert udf_calls.value == 8


def test_label_propagation_recomputes_only_neighbours_of_changed_nodes(spark):
    session = large_table_session(spark)
    path = [(n, [n - 1, n + 1]) for n in range(8)]
    cliques = [(n, list(range(n - n % 20, n - n % 20 + 20))) for n in range(20, 420)]
    graph = Neighbours.of_friendships(make_df(session, path + cliques))
    with shuffled(session) as shuffle_metrics:
        labels = tuples(propagate_labels(graph, 4, F.col("community")))
    assert labels == [(n, max(0, n - 4)) for n, _ in path] + [
        (n, ids[0]) for n, ids in cliques
    ]
    assert 0 < shuffle_metrics["rows"] < 3 * graph.edge_count
