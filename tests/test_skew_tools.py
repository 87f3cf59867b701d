"""Tests for row numbers, running aggregates, top-N joins and set intersections, with and without skew."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from kithgraph.operators.adjacency import paginate_reverse_adjacency
from kithgraph.operators.lineage import materialize_and_count, materialize
from kithgraph.operators.neighbours import Neighbours
from kithgraph.operators.ordering import with_preceding_aggregates, with_position
from kithgraph.operators.ranking import join_top_n
from kithgraph.operators.skew import Lookup, prepare_lookup, split_hot_keys
from kithgraph.settings import BROADCAST_ROWS
from tests.support import make_df, tuples

SCHEMA = "key bigint, time bigint, value bigint"


@pytest.fixture
def rows():
    rng = random.Random(3)
    keys = [0] * 100 + [rng.randrange(1, 60) for _ in range(100)]
    return [
        (key, time, rng.choice([None, None, time])) for time, key in enumerate(keys)
    ]


def test_positions_are_consecutive(either_spark, rows):
    numbered_df = with_position(
        make_df(either_spark, rows, SCHEMA), [F.desc("key"), "time"]
    )
    sorted_rows = sorted(rows, key=lambda row: (-row[0], row[1]))
    assert tuples(numbered_df.select("position", "time")) == [
        (position, row[1]) for position, row in enumerate(sorted_rows, start=1)
    ]


@pytest.mark.parametrize("within", [["key"], []])
def test_running_aggregates_span_range_partitions(either_spark, rows, within):
    value_col = F.col("value")
    df = make_df(either_spark, rows, SCHEMA)
    result_df = with_preceding_aggregates(
        df, within, ["time"], totals={"sum": value_col}, latest={"last": value_col}
    )
    expected = []
    for key, time, _ in rows:
        preceding = [
            v for k, _, v in rows[:time] if v is not None and (k == key or not within)
        ]
        expected.append((time, sum(preceding), preceding[-1] if preceding else None))
    assert tuples(result_df.select("time", "sum", "last")) == expected


def test_join_top_n_applies_per_request_limit(either_spark):
    df = either_spark.range(3_000).selectExpr("if(id < 5, 1L, 2L) AS key", "id")
    request_rows = [(7, 1, 9), (8, 2, 2), (9, 2, 2_500)]
    requests_df = make_df(
        either_spark, request_rows, "who bigint, key bigint, depth bigint"
    )
    grouped_top_n = join_top_n(requests_df, df, ["key"], ["id"]).groupBy("who")
    result_df = grouped_top_n.agg(F.count("*"), F.min("id"), F.max("id"))
    assert tuples(result_df) == [(7, 5, 0, 4), (8, 2, 5, 6), (9, 2_500, 5, 2_504)]


def test_only_keys_above_threshold_are_hot(spark, rows):
    df = make_df(spark, rows, SCHEMA)
    regular_df, hot_df = split_hot_keys(df, ["key"], 99)
    assert (regular_df.count(), tuples(hot_df.groupBy("key").count())) == (
        100,
        [(0, 100)],
    )
    assert split_hot_keys(df, ["key"], 100)[1] is None


@pytest.mark.parametrize(
    ("size", "strategy"), [(5, "BroadcastHashJoin"), (6, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_threshold(tight_spark, capsys, size, strategy):
    tight_spark.range(100).join(prepare_lookup(tight_spark.range(size)), "id").explain()
    assert strategy in capsys.readouterr().out


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_hot_key_spans_partitions_when_lookup_is_too_large_to_broadcast(spark, how):
    session = spark.newSession()
    session.conf.set(BROADCAST_ROWS.key, 100)
    session.conf.set("spark.sql.adaptive.enabled", False)
    key_expr = "CASE id % 4 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    facts_df = session.range(8_000).selectExpr(key_expr, "id")
    lookup_df = session.range(4_000).selectExpr("id AS key", "-id AS value")
    joined_df = Lookup.of(lookup_df).onto(facts_df, "key", how)
    assert tuples(joined_df) == tuples(facts_df.join(lookup_df, "key", how))
    partition_counts_df = joined_df.groupBy("key", F.spark_partition_id()).count()
    assert partition_counts_df.agg(F.max("count")).first()[0] <= 1_100


def test_large_sets_are_chunked_and_still_intersect_exactly(either_spark):
    neighbours = {
        1: range(400),
        2: range(300, 900, 2),
        3: [5, 300, 301],
        4: [5, 899],
        5: [],
    }
    edges = [
        (person, friend) for person, friends in neighbours.items() for friend in friends
    ]
    graph = Neighbours(make_df(either_spark, edges, "person bigint, friend bigint"))
    assert graph.chunks.agg(F.max(F.size("neighbours"))).first()[0] < 200
    pairs = list(itertools.permutations(neighbours, 2))
    counts_df = graph.shared_counts(
        make_df(either_spark, pairs, "a bigint, b bigint"), "a", "b"
    )
    assert tuples(counts_df) == [
        (a, b, len(set(neighbours[a]) & set(neighbours[b]))) for a, b in pairs
    ]


def test_only_last_reverse_adjacency_page_is_partial(either_spark):
    graph_df = make_df(either_spark, [(person, [0, 0]) for person in range(-2, 6)])
    assert tuples(paginate_reverse_adjacency(graph_df, 3)) == [
        (0, 1, [-2, -1, 1]),
        (0, 2, [2, 3, 4]),
        (0, 3, [5]),
    ]


def test_materialize_applies_required_config_to_caller_session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.unionOutputPartitioning", True)
    materialize(session.range(1))
    assert session.conf.get("spark.sql.unionOutputPartitioning") == "false"


def test_materialize_keeps_planning_fast_for_iterative_self_joins(spark):
    df = spark.range(0, 3, 1, 1)
    for step in range(1, 41):
        df = materialize(df.join(F.broadcast(df), "id"), step)
    assert tuples(df) == [(0,), (1,), (2,)]


@pytest.mark.parametrize("size", [0, 3])
def test_counts_rows_for_written_and_checkpointed_steps(spark, size):
    results = [
        materialize_and_count(spark.range(size), step) for step in (None, 1, 2, 3)
    ]
    assert [bool(df.inputFiles()) for df, _ in results] == [False, True, False, True]
    assert [(df.count(), row_count) for df, row_count in results] == [(size, size)] * 4
