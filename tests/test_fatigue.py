"""Tests that previously shown suggestions get their mutual counts in the same pass as the rest."""

from kithgraph.operators import policies
from tests.shuffles import large_table_session, make_ring_graph
from tests.support import at, make_df, tuples


def test_shown_pairs_are_not_recounted(spark, monkeypatch):
    session = large_table_session(spark)
    monkeypatch.setattr(policies, "RowIndex", None)
    outcomes = [
        (21, None),
        (25, "ignored"),
        (15, "dismissed"),
        (26, None),
        (26, None),
        (28, None),
    ]
    impressions = [
        (n, 20, c, 1, "feed", None, outcome, at(), at())
        for n, (c, outcome) in enumerate(outcomes)
    ]
    ranked_df = policies.with_fatigue(
        make_ring_graph(session, 40, 4),
        make_df(session, impressions, "suggestion_log"),
        k=4,
    )
    result_df = ranked_df.filter("person = 20").select(
        "rank", "candidate", "mutual_count", "times_shown"
    )
    assert tuples(result_df) == [
        (1, 14, 3, 0),
        (2, 13, 2, 0),
        (3, 25, 4, 1),
        (4, 27, 2, 0),
    ]
