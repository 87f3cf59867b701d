"""Tests that connectors (mutual friends) are collected while counting, with lookups only for hubs."""

from kithgraph.operators.policies import explained
from kithgraph.operators.skew import Lookup, sparse_join
from kithgraph.settings import HUB_PAIRS, HUB_SIZE
from tests.shuffles import large_table_session, make_ring_graph, shuffled
from tests.support import make_df, tuples


def make_members(session, count):
    return session.range(count).selectExpr("id AS person", "string(id) AS display_name")


def test_shuffles_fewer_rows_than_connectors(spark):
    session = large_table_session(spark)
    with shuffled(session) as shuffle_metrics:
        rows = tuples(
            explained(make_ring_graph(session, 200, 10), make_members(session, 200))
        )
    assert len(rows) == 2_000 and (50, 39, 10, 1, 10, [40, 41, 42], "40") in rows
    assert 0 < shuffle_metrics["rows"] < sum(row[4] for row in rows)


def test_connector_with_hub_and_non_hub_lists_is_counted_once(spark):
    session = spark.newSession()
    session.conf.set(HUB_SIZE.key, 3)
    session.conf.set(HUB_PAIRS.key, 0)
    friend_lists = [
        (7, [1, 2, 3, 4]),
        (9, [1, 2, 3, 4]),
        (7, [1, 2]),
        (8, [1, 2, 5]),
        (8, [1, 5, 5]),
    ]
    suggestions_df = explained(
        make_df(session, friend_lists), make_members(session, 8), shown=2, k=2
    )
    expected = [(1, 2, 4, 1, 3, [7, 8], "7"), (1, 5, 3, 2, 1, [8], None)]
    assert tuples(suggestions_df.filter("person = 1")) == expected


def test_sparse_join_filters_most_unmatched_rows_before_shuffle(spark):
    session = large_table_session(spark)
    lookup = Lookup(session.range(200).selectExpr("int(id * 50) AS id"), 200)
    with shuffled(session) as shuffle_metrics:
        rows = tuples(sparse_join(session.range(10_000), lookup, ["id"]))
    assert (
        rows == [(n,) for n in range(0, 10_000, 50)]
        and 0 < shuffle_metrics["rows"] < 2_000
    )
