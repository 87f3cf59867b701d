"""Tests for shuffle cost in community detection when the node table is too large to broadcast."""

from pyspark.sql import functions as F

from kithgraph.graph import communities, modularity
from kithgraph.operators.neighbours import Neighbours
from tests.shuffles import large_table_session
from tests.support import make_df, tuples

PEOPLE, CLIQUE = 1_200, 50
EXPECTED_COMMUNITIES = [(n, n - n % CLIQUE) for n in range(PEOPLE)]


def make_clique_graph(session):
    friend_lists = [
        (n, list(range(community, community + CLIQUE)))
        for n, community in EXPECTED_COMMUNITIES
    ]
    return Neighbours.of_friendships(make_df(session, friend_lists))


def test_label_propagation_stops_on_convergence(spark, monkeypatch):
    session = large_table_session(spark)
    graph = make_clique_graph(session)
    relay_calls = []
    original_relay = graph.relay
    monkeypatch.setattr(
        graph, "relay", lambda *args: relay_calls.append(1) or original_relay(*args)
    )
    result_df = modularity.modularity_communities(graph, graph.degrees.select("person"))
    assert tuples(result_df) == EXPECTED_COMMUNITIES
    assert len(relay_calls) < modularity.WARM_UP_STEPS


def test_move_evaluation_shuffles_edges_once(spark, capsys):
    level = modularity._build_first_level(make_clique_graph(large_table_session(spark)))
    level._judge(level.start).explain()
    plan = capsys.readouterr().out
    assert plan[: plan.index("Union")].count("Exchange") == 1


def test_overlapping_communities_computes_friend_counts_once(spark, monkeypatch):
    session = large_table_session(spark)
    graph = make_clique_graph(session)
    udf_calls = session.sparkContext.accumulator(0)
    original_relay = graph.relay
    counting_udf = F.udf(lambda value: udf_calls.add(1) or value, "bigint")
    person_col = counting_udf.asNondeterministic()("person")
    monkeypatch.setattr(
        graph,
        "relay",
        lambda values: original_relay(values).withColumn("person", person_col),
    )
    communities_df = make_df(
        session, EXPECTED_COMMUNITIES, "person bigint, community bigint"
    )
    actual = tuples(communities.overlapping_communities(graph, communities_df))
    assert actual == [
        (*membership, True, CLIQUE - 1, 1.0, CLIQUE)
        for membership in EXPECTED_COMMUNITIES
    ]
    assert udf_calls.value == PEOPLE * CLIQUE
