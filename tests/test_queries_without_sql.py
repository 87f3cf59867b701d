"""Tests for queries with no SQL equivalent, using brute-force results and held-out data."""

import numpy as np
import pytest

from kithgraph.plans.catalog import named_queries, sql_statements
from kithgraph.plans.shared_sql import CANDIDATES, EVENTS, STORED_GRAPH, statement
from kithgraph.plans.variants_sql import RECIPROCAL_RECOMMENDATIONS
from tests import brute_force
from tests.support import run_sql, tuples

QUERY_NAMES = [name for name in named_queries() if name not in sql_statements()]

LABELLED_CANDIDATES = statement(
    STORED_GRAPH,
    CANDIDATES,
    EVENTS,
    """
    SELECT *, row_number() OVER (PARTITION BY person ORDER BY mutual_count DESC, candidate) AS rank,
        EXISTS (FROM adds a WHERE a.person = c.person AND a.friend = c.candidate)::BIGINT AS label
    FROM candidates c""",
)


class QueryRun:
    """Query results for one data directory, with an in-memory reference graph for validation."""

    def __init__(self, pool, session, data_dir):
        def run_query(name):
            return named_queries()[name](session, data_dir).toArrow()

        self.data_dir = data_dir
        self.futures = {name: pool.submit(run_query, name) for name in QUERY_NAMES}
        self.rows = brute_force.read_adjacency_rows(data_dir)
        self.graph = brute_force.friendship_graph(self.rows)

    def tuples(self, name):
        return tuples(self.futures[name].result())

    def pandas(self, name):
        return self.futures[name].result().to_pandas()

    def sql(self, sql):
        return run_sql(sql, self.data_dir).to_pandas()


@pytest.fixture(scope="module")
def runs(pool, spark, tight_spark, medium_dir, odd_dir, empty_dir):
    return {
        "ordinary": QueryRun(pool, spark, medium_dir),
        "skewed": QueryRun(pool, tight_spark, odd_dir),
        "empty": QueryRun(pool, spark, empty_dir),
    }


@pytest.fixture(params=["ordinary", "skewed"])
def run(request, runs):
    return runs[request.param]


@pytest.fixture
def ordinary(runs):
    return runs["ordinary"]


def assert_ranked(result, score_col):
    for _, rows in result.groupby("person"):
        sorted_rows = rows.sort_values(
            [score_col, "candidate"], ascending=[False, True]
        )
        assert list(sorted_rows["rank"]) == list(range(1, len(rows) + 1))
        assert len(rows) <= 10


def test_introductions_match_sequential_greedy_matching(run):
    pairs = [
        row[:3] for row in tuples(run_sql(RECIPROCAL_RECOMMENDATIONS, run.data_dir))
    ]
    assert run.tuples("one_to_one_introductions") == brute_force.greedy_matching(pairs)


def test_approx_top_candidates_are_within_tolerance(run):
    expected = run.sql(LABELLED_CANDIDATES)
    actual = run.pandas("approx_top_candidates")
    assert_ranked(actual, "estimate")
    actual = actual.merge(
        expected.drop(columns="rank"), on=["person", "candidate"], how="left"
    )
    assert actual.estimate.between(1, actual.mutual_count).all()
    tolerance = np.maximum(1, 0.2 * actual.mutual_count)
    assert (actual.mutual_count - actual.estimate <= tolerance).mean() >= 0.9
    by_rank = expected[expected["rank"] <= 10].merge(
        actual, on=["person", "rank"], how="left"
    )
    tolerance = np.maximum(1, 0.2 * by_rank.mutual_count_x)
    assert (by_rank.mutual_count_y >= by_rank.mutual_count_x - tolerance).mean() >= 0.9


def test_random_walk_scores_approximate_personalised_page_rank(run):
    actual = run.pandas("recommend_random_walk")
    listed_ids = brute_force.listed_ids(run.rows)
    assert_ranked(actual, "score")
    expected = brute_force.personalised_page_rank(run.graph, stop=0.25)
    for person in expected.index:
        expected.loc[person, expected.columns.isin([person, *listed_ids[person]])] = 0.0
    expected_scores = np.array(
        [expected.at[pair] for pair in zip(actual.person, actual.candidate)]
    )
    assert (expected_scores > 0).all()
    assert set(actual.person) == set(expected.index[expected.sum(axis=1) > 0])
    assert (abs(expected_scores - actual.score) <= 0.005).mean() >= 0.9
    assert expected_scores.sum() >= 0.85 * np.sort(expected.to_numpy())[:, -10:].sum()


def test_approx_weekly_audience_is_within_tolerance(run):
    exact_sql = """
        SELECT candidate, date_trunc('week', shown_at)::DATE, count(DISTINCT person)
        FROM suggestion_log WHERE person IS NOT NULL GROUP BY ALL"""
    assert run.tuples("approx_candidate_audience") == [
        (candidate, week, pytest.approx(viewer_count, rel=0.05, abs=1))
        for candidate, week, viewer_count in tuples(run_sql(exact_sql, run.data_dir))
    ]
