"""Tests that each query with a reference SQL statement matches that statement's result exactly."""

import pytest

from kithgraph.plans.catalog import named_queries, sql_statements
from tests.support import assert_same_table, run_sql

# Maps each scenario to the fixture names of its Spark session and data directory.
SCENARIOS = {
    "ordinary": ("spark", "small_dir"),
    "odd": ("spark", "odd_dir"),
    "skewed": ("tight_spark", "odd_dir"),
    "empty": ("spark", "empty_dir"),
}


@pytest.fixture(scope="module")
def results(request, pool):
    def submit_query(name, setting):
        session, data_dir = map(request.getfixturevalue, SCENARIOS[setting])
        return pool.submit(lambda: named_queries()[name](session, data_dir).toArrow())

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [item.callspec.params for item in selected_tests]
    return {(case["name"], case["setting"]): submit_query(**case) for case in cases}


@pytest.mark.parametrize("name", sql_statements())
@pytest.mark.parametrize("setting", SCENARIOS)
def test_query_matches_reference_sql(request, results, name, setting):
    data_dir = request.getfixturevalue(SCENARIOS[setting][1])
    assert_same_table(
        results[name, setting].result(), run_sql(sql_statements()[name], data_dir)
    )
