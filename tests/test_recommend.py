"""Tests for the recommendation job's rules, hub optimizations and physical plan."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kithgraph.operators import recommend, scoring
from kithgraph.sources.tables import read_table
from tests import brute_force, sample
from tests.support import make_df, tuples

RULE_CASES = {
    "ids without a row get lists": ([(1, [2, 3])], [(2, [3]), (3, [2])]),
    "a self-entry suggests nobody new": ([(1, [1, 2]), (2, [1])], []),
    "exclusion is one-way": ([(1, [2, 3]), (2, [3]), (3, [1])], [(3, [2])]),
    "ties go by number, not by text": (
        [(1, [100, 9, 10, 2])],
        [(2, [9, 10, 100]), (9, [2, 10, 100]), (10, [2, 9, 100]), (100, [2, 9, 10])],
    ),
    "a clique gets no rows": ([(1, [2, 3]), (2, [1, 3]), (3, [1, 2])], []),
    "friendless but listed": (
        [(1, [2, 3]), (2, None)],
        [(2, None), (2, [3]), (3, [2])],
    ),
    "a repeated entry is not its own candidate": (
        [(1, [200, 200, 3])],
        [(3, [200]), (200, [3])],
    ),
    "only null lists are friendless": (
        [(9, None), (9, None), (8, [])],
        [(9, None), (9, None)],
    ),
    "null entries are ignored": ([(1, [None, 2, 3, None])], [(2, [3]), (3, [2])]),
}

IDS = st.integers(-3, 20)
GRAPHS = st.lists(
    st.tuples(IDS, st.none() | st.lists(IDS | st.none(), min_size=3, max_size=25)),
    min_size=6,
)


@pytest.mark.parametrize("rule", RULE_CASES)
def test_recommendation_rule(spark, rule):
    rows, expected = RULE_CASES[rule]
    assert tuples(recommend.recommend(make_df(spark, rows))) == expected


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(rows=GRAPHS, k=st.integers(1, 6))
def test_ranking_matches_brute_force(spark, tight_spark, rows, k):
    for session in (spark, tight_spark):
        ranked_df = recommend.top_candidates(make_df(session, rows), k)
        assert tuples(ranked_df) == brute_force.ranked_candidates(rows, k)


def test_mutual_counts_are_exact_across_magnitudes(spark):
    counts = [1, 2, 4, 5, 127, 128, 129, 130, 700]
    rows = [(0, [-1, count]) for count in counts for _ in range(count)]
    scores_df = recommend.mutual_counts(make_df(spark, rows)).filter("person = -1")
    assert tuples(scores_df) == [(-1, count, count, False) for count in counts]


def test_composed_operators_match_brute_force_ranking(spark, odd_dir):
    graph_df = read_table(spark, odd_dir, "friend_lists")
    pairs_df = recommend.second_degree_pairs(graph_df)
    scores_df = pairs_df.groupBy("person", "candidate").agg(
        F.count("*").alias("mutual_count")
    )
    edges_df = graph_df.select("person", F.explode("friends").alias("friend"))
    ranked_df = recommend.top_k(recommend.exclude_existing(scores_df, edges_df), 3)
    assert tuples(ranked_df) == brute_force.ranked_candidates(
        brute_force.read_adjacency_rows(odd_dir), 3
    )


def test_k_can_exceed_window_group_limit_threshold(spark, odd_dir):
    ranked_df = recommend.top_candidates(
        read_table(spark, odd_dir, "friend_lists"), 5_000
    )
    assert tuples(ranked_df) == brute_force.ranked_candidates(
        brute_force.read_adjacency_rows(odd_dir), 5_000
    )


def test_rejects_k_below_one(spark):
    with pytest.raises(ValueError, match="k must be at least 1"):
        recommend.recommend(make_df(spark, []), 0)


def test_large_overlapping_lists_avoid_pair_explosion(spark):
    graph_df = make_df(
        spark, [(-1, list(range(60_000))), (-2, list(range(20_000, 70_000)))]
    )
    ranked_df = recommend.top_candidates(graph_df, 1).filter(
        "person IN (0, 20000, 59999, 69999)"
    )
    assert tuples(ranked_df.drop("rank")) == [
        (0, 1, 1),
        (20_000, 20_001, 2),
        (59_999, 20_000, 2),
        (69_999, 20_000, 1),
    ]


LONG_LISTS = {
    "random": [random.Random(n).sample(range(3_000), 900) for n in range(30)],
    "large ids shared": [
        [*range(100 * n, 100 * n + 100), *range(1_000, 1_500)] for n in range(5)
    ],
}


@pytest.mark.parametrize("shape", LONG_LISTS)
def test_estimated_count_includes_all_entries_of_long_lists(spark, shape):
    membership = np.array(
        [np.isin(np.arange(3_000), ids) for ids in LONG_LISTS[shape]], float
    )
    counts = membership.T @ membership
    np.fill_diagonal(counts, 0)
    graph_df = make_df(
        spark, [(-1 - n, ids) for n, ids in enumerate(LONG_LISTS[shape])]
    )
    assert tuples(scoring.by_estimated_count(graph_df)) == sorted(
        (person, candidate, counts[person, candidate], rank)
        for person in np.flatnonzero(membership.any(axis=0))
        for rank, candidate in enumerate(
            np.argsort(-counts[person], kind="stable")[:10], start=1
        )
    )


def test_ranking_plan_has_one_shuffle_and_no_join(spark, small_dir, capsys):
    recommend.recommend(read_table(spark, small_dir, "friend_lists")).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "WindowGroupLimit" in plan
    assert not any(
        keyword in plan
        for keyword in ("Join", "Cartesian", "Python", "SinglePartition")
    )
