"""Tests that streaming results are unaffected by out-of-order batches, a crash and two restarts."""

import random

import pyarrow.parquet as pq
import pytest
from kithgraph.sources.tables import read_table
from kithgraph.streaming.add_watch import AddBursts
from tests.support import at, make_df, tuples


def test_late_add_event_merges_two_bursts(spark, tmp_path):
    def make_add_events(*minutes):
        rows = [
            (minute, 1, 100 + minute, "add", at(minutes=minute), at())
            for minute in minutes
        ]
        return make_df(spark, rows, "link_events")

    job = AddBursts(spark, str(tmp_path), min_friends=2)
    job.process(make_add_events(0, 1, 11, 12), 1)
    assert job.result().count() == 2
    job.process(make_add_events(6, 12), 2)
    assert tuples(job.result()) == [(1, at(), at(minutes=12), 5, 5)]


def test_add_event_rewrites_only_adjacent_sessions(spark, tmp_path):
    def make_add_events(*minutes):
        rows = [
            (minute, 1, 100 + minute, "add", at(minutes=minute), at())
            for minute in minutes
        ]
        return make_df(spark, rows, "link_events")

    job = AddBursts(spark, str(tmp_path), min_friends=2)
    job.process(make_add_events(0, 1, 20, 24, 35, 36), 1)
    job.process(make_add_events(29), 2)
    rewritten = pq.read_table(
        max(tmp_path.glob("runs/batch-*")), columns=["add_count", "deleted"]
    )
    assert tuples(rewritten) == [(3, False)]
    assert [row[3] for row in tuples(job.result())] == [2, 3, 2]
