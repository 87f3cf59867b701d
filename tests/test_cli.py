"""End-to-end tests for the CLI commands."""

import shutil

import pytest

from kithgraph import cli
from kithgraph.plans import streams_sql
from kithgraph.plans.catalog import named_queries
from kithgraph.streaming.add_watch import AddBursts
from tests import sample
from tests.support import run_sql, tuples


def run(*args):
    cli.main([str(arg) for arg in args])


def test_stream_processes_available_input_files(spark, odd_dir, tmp_path):
    (tmp_path / "link_events").mkdir()
    shutil.copy(f"{odd_dir}/link_events.parquet", tmp_path / "link_events")
    run("stream", "add-bursts", tmp_path, tmp_path / "job")
    alerts_df = AddBursts(spark, str(tmp_path / "job")).result()
    assert tuples(alerts_df) == tuples(run_sql(streams_sql.STREAM_ADD_BURSTS, odd_dir))
    with pytest.raises(ValueError, match="pass --graph"):
        run("stream", "friend-counts", tmp_path, tmp_path / "other")


def test_every_query_is_listed_with_a_summary(capsys):
    run("list")
    summaries = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(summaries) == list(named_queries())
    assert all(summary.endswith(".") for summary in summaries.values())
