"""Tests for ranking by Jaccard similarity on a graph too large to broadcast."""

from kithgraph.operators.scoring import by_jaccard
from kithgraph.settings import BROADCAST_ROWS
from tests.support import tuples, make_undirected_adjacency


def test_jaccard_ranking_breaks_ties_by_id_without_broadcast(spark, capsys):
    session = spark.newSession()
    session.conf.set(BROADCAST_ROWS.key, 3)
    edges = [(0, 1), (0, 2), (2**62, 1), *((-7, friend) for friend in (1, 2, 3, 4))]
    ranked_df = by_jaccard(make_undirected_adjacency(session, edges))
    ranked_df.explain()
    assert "BroadcastExchange" not in capsys.readouterr().out
    assert tuples(ranked_df.filter("person = 0")) == [
        (0, -7, 2, 0.5, 1),
        (0, 2**62, 1, 0.5, 2),
    ]
