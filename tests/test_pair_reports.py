"""Tests that all-pairs reports assign global sort positions without shuffling the pairs."""

from collections import Counter
from itertools import permutations

import pytest
from kithgraph.plans import steps
from kithgraph.settings import GATHER_SIZE
from tests.shuffles import large_table_session, shuffled
from tests.support import make_df, tuples

# Person 30 is a hot key: they appear in every list, so their candidate occurrences exceed GATHER_SIZE.
LISTS = [(n, [30, *range(n, 300, 5)]) for n in range(5)] + [
    (30, [30, 7, 12]),
    (7, [30, 12, 17]),
]
PAIR_COUNTS = Counter(pair for _, friends in LISTS for pair in permutations(friends, 2))
SCORES = [
    (p, c, n)
    for (p, c), n in PAIR_COUNTS.items()
    if p != c and c not in dict(LISTS).get(p, [])
]
BY_PERSON = sorted(SCORES, key=lambda row: (-row[0], row[2], row[1]))


@pytest.fixture
def session(spark):
    new_session = large_table_session(spark)
    new_session.conf.set(GATHER_SIZE.key, 300)
    return new_session


@pytest.fixture
def folder(spark, tmp_path):
    lines = [(f"{person}\t{','.join(map(str, friends))}",) for person, friends in LISTS]
    for name, rows in [("friend_lists", LISTS), ("adjacency_lines", lines)]:
        make_df(spark, rows, name).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def assert_positions(result_df, expected):
    rows = tuples(result_df.select("position", "person", "candidate", "mutual_count"))
    assert rows == [(position, *row) for position, row in enumerate(expected, 1)]


@pytest.mark.parametrize("query", [steps.sort_by_strength])
def test_sort_by_strength_assigns_positions_without_shuffling_pairs(
    session, folder, query
):
    expected = sorted(SCORES, key=lambda row: (-row[2], row[1], row[0]))
    with shuffled(session) as shuffle_metrics:
        assert_positions(query(session, folder), expected)
    assert 0 < shuffle_metrics["rows"] < len(SCORES) / 4


def test_sort_by_person_assigns_positions_without_shuffling_pairs(session, folder):
    with shuffled(session) as shuffle_metrics:
        assert_positions(steps.sort_by_person_count(session, folder), BY_PERSON)
    assert 0 < shuffle_metrics["rows"] < len(SCORES) / 4
