"""Tests that backfill adds no shuffle cost for members whose suggestion lists are already full."""

from kithgraph.operators.policies import with_backfill
from tests.shuffles import large_table_session, make_ring_graph, shuffled
from tests.support import tuples


def test_full_lists_are_not_reranked(spark):
    session = large_table_session(spark)
    members_df = session.range(301).selectExpr(
        "int(id) AS person", "string(null) AS city"
    )
    suggestions_df = with_backfill(make_ring_graph(session, 300, 6), members_df)
    with shuffled(session) as shuffle_metrics:
        rows = tuples(suggestions_df)
    assert [row[2] for row in rows[:-10]] == ["mutual"] * 3_000
    assert rows[-10:] == [(300, n, "popular", n + 1) for n in range(10)]
    assert 0 < shuffle_metrics["rows"] < 300
