"""Tests for operator query plans when the input tables are too large to broadcast."""

import re

import pytest
from pyspark.sql import functions as F

from kithgraph.operators import recommend
from kithgraph.operators.counting import best_candidates
from kithgraph.operators.engagement import compute_funnel
from kithgraph.operators.evidence import Evidence
from kithgraph.operators.follow_ups import follow_up_suggestions
from kithgraph.operators.neighbours import Neighbours
from kithgraph.settings import BROADCAST_ROWS, TASK_ROWS
from tests.support import at, make_df, tuples

LISTS = [(1, [2, 3]), (2, [1, 3, 4, 5]), (3, [2]), (4, [2, 3]), (5, [9])]


@pytest.fixture
def session(spark):
    new_session = spark.newSession()
    new_session.conf.set(BROADCAST_ROWS.key, 0)
    new_session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    new_session.conf.set("spark.sql.shuffle.partitions", 2)
    return new_session


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain()
        return capsys.readouterr().out

    return capture_plan


def test_shared_counts_evaluates_input_pairs_once(session):
    udf_calls = session.sparkContext.accumulator(0)
    counting_udf = F.udf(lambda value: udf_calls.add(1) or value, "bigint")
    pairs_df = session.range(2, 6).select(
        F.lit(1).cast("bigint").alias("a"), counting_udf("id").alias("b")
    )
    counts_df = Neighbours.of_links(make_df(session, LISTS)).shared_counts(
        pairs_df, "b", "a"
    )
    assert tuples(counts_df) == [(1, 2, 1), (1, 3, 1), (1, 4, 2), (1, 5, 0)]
    assert udf_calls.value == 4


def test_follow_ups_for_short_lists_are_scored_without_pair_join(session, monkeypatch):
    graph = Neighbours.of_links(make_df(session, LISTS))
    joined_pairs = []

    def shared_counts_spy(pairs, *endpoint_cols):
        joined_pairs.extend(tuples(pairs))
        return Neighbours.shared_counts(graph, pairs, *endpoint_cols)

    monkeypatch.setattr(graph, "shared_counts", shared_counts_spy)
    add_events_df = make_df(
        session, [(7, 1, 2), (8, 6, 5)], "event_id bigint, person bigint, friend bigint"
    )
    result_df = follow_up_suggestions(add_events_df, graph).select(
        "event_id", "candidate", "shared_count"
    )
    assert (tuples(result_df), joined_pairs) == ([(7, 4, 2), (7, 5, 0), (8, 9, 0)], [])


def test_top_candidates_partitions_scale_with_candidate_volume(session, plan_of):
    expected = tuples(recommend.top_candidates(make_df(session, LISTS)))
    session.conf.set(TASK_ROWS.key, 10)
    ranked_df = recommend.top_candidates(make_df(session, LISTS))
    assert re.search(r"hashpartitioning\(person#\w+, 7\)", plan_of(ranked_df))
    assert tuples(ranked_df) == expected


def test_friend_lists_are_shuffled_once_for_large_person_subset(session, plan_of):
    adjacency_df = make_df(session, LISTS)
    persons_df = make_df(session, [(1,), (5,), (5,)], "person bigint")
    ranked_df = best_candidates(
        Evidence.of_rows(adjacency_df).for_persons(persons_df), 10
    )
    # One of the shuffles is for persons_df itself.
    assert plan_of(ranked_df).count("Exchange") <= 2
    assert tuples(ranked_df) == tuples(
        recommend.top_candidates(adjacency_df).filter("person IN (1, 5)")
    )


def test_existing_edges_are_excluded_without_sort(session, plan_of):
    scores_df = make_df(
        session, [(1, 2), (2, 1), (2, 1), (None, 2)], "person bigint, candidate bigint"
    )
    edges_df = make_df(session, [(1, 2), (None, 2)], "person bigint, friend bigint")
    filtered_df = recommend.exclude_existing(scores_df, edges_df)
    assert "Sort" not in plan_of(filtered_df)
    assert tuples(filtered_df) == [(None, 2), (2, 1), (2, 1)]


def test_ranking_partitions_scale_with_pair_count(session, plan_of):
    session.conf.set(TASK_ROWS.key, 10)
    scores_df = session.range(50).selectExpr(
        "id % 5 AS person", "id AS candidate", "1 mutual_count"
    )
    ranked_df = recommend.rank_candidates(scores_df)
    assert re.search(r"hashpartitioning\(person#\w+, 5\)", plan_of(ranked_df))
    assert tuples(ranked_df.select("candidate", "rank")) == [
        (n, n // 5 + 1) for n in range(50)
    ]


def test_funnel_partitions_scale_with_log_size(session, plan_of):
    session.conf.set(TASK_ROWS.key, 16)
    impressions = [
        (n, n % 3 or None, 9, 1, "feed", None, "requested", at(), at())
        for n in range(10)
    ]
    funnel_df = compute_funnel(make_df(session, impressions * 2, "suggestion_log"))
    assert re.search(r"hashpartitioning\(person#\w+, 5\)", plan_of(funnel_df))
    assert [row[2:] for row in tuples(funnel_df)] == [(10, 2, 10, 0, 1.0)] * 4
